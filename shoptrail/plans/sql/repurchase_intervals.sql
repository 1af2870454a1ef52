WITH gaps AS (
    SELECT user_id, item_id, day - lag(day) OVER (PARTITION BY user_id, item_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT user_id, item_id, day FROM $complete_events WHERE action = 'buy')
)
SELECT item_id, count(DISTINCT user_id) AS repeat_buyers, count(*) AS intervals, avg(gap) AS mean_days,
    median(gap) AS median_days
FROM gaps
WHERE gap IS NOT NULL
GROUP BY item_id
