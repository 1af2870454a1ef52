WITH marked AS (
    SELECT *, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > 1800 AS opens FROM $messages
    WHERE user_id IS NOT NULL AND t IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY t) AS visit FROM marked)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS event_count,
    count(*) FILTER (action = 'buy') AS buy_count
FROM numbered
GROUP BY user_id, visit
