WITH clicked AS (
    SELECT *, min(t) FILTER (action = 'click') OVER (PARTITION BY user_id, item_id, category) AS first_click
    FROM $complete_events
),
delays AS (
    SELECT category, min(t - first_click) AS delay
    FROM clicked
    WHERE action = 'buy' AND t >= first_click
    GROUP BY user_id, item_id, category
)
SELECT category, count(*) AS purchases, avg(delay) AS mean_seconds,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_seconds,
    list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM delays
GROUP BY category
