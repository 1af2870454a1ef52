WITH totals AS (
    SELECT user_id, count(*) FILTER (action = 'click') AS clicks, count(*) FILTER (action = 'collect') AS collects,
        count(*) FILTER (action = 'cart') AS carts, count(*) FILTER (action = 'buy') AS buys,
        min(day) AS first_date, max(day) AS last_date, count(DISTINCT day) AS active_days
    FROM $timed_events
    WHERE user_id IS NOT NULL
    GROUP BY user_id
),
repurchases AS (SELECT user_id, count(item_id) AS items FROM $item_user_buys WHERE buy_times >= 2 GROUP BY user_id),
runs AS (
    SELECT user_id, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INTEGER AS run FROM $user_days
),
streaks AS (
    SELECT user_id, max(days) AS longest FROM (SELECT user_id, count(*) AS days FROM runs GROUP BY user_id, run)
    GROUP BY user_id
),
favourites AS (
    SELECT user_id, category AS top_category FROM user_behavior
    WHERE action = 'click' AND category IS NOT NULL
    GROUP BY user_id, category
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) = 1
)
SELECT user_id, clicks, collects, carts, buys, coalesce(items, 0) AS repurchased_items, first_date, last_date,
    active_days, coalesce(longest, 0) AS longest_streak, top_category
FROM totals
LEFT JOIN repurchases USING (user_id)
LEFT JOIN streaks USING (user_id)
LEFT JOIN favourites USING (user_id)
