WITH firsts AS (
    SELECT user_id, item_id, action, list_position(['click', 'collect', 'cart', 'buy'], action) AS step, min(t) AS t
    FROM $complete_events
    GROUP BY ALL
),
routes AS (
    SELECT user_id, string_agg(action, '>' ORDER BY t, step) AS pattern
    FROM firsts
    WHERE step IS NOT NULL
    GROUP BY user_id, item_id
)
SELECT pattern, count(*) AS paths, count(DISTINCT user_id) AS users, paths / sum(paths) OVER () AS share
FROM routes
GROUP BY pattern
