WITH taken AS (SELECT DISTINCT user_id, item_id, action, t FROM $complete_events),
clicked AS (SELECT user_id, item_id, t AS began, t AS reached FROM taken WHERE action = 'click'),
collected AS (
    SELECT user_id, item_id, began, min(t) AS reached FROM clicked JOIN taken USING (user_id, item_id)
    WHERE action = 'collect' AND t BETWEEN reached AND began + 604800 GROUP BY ALL
),
carted AS (
    SELECT user_id, item_id, began, min(t) AS reached FROM collected JOIN taken USING (user_id, item_id)
    WHERE action = 'cart' AND t BETWEEN reached AND began + 604800 GROUP BY ALL
),
bought AS (
    SELECT user_id, item_id, began, min(t) AS reached FROM carted JOIN taken USING (user_id, item_id)
    WHERE action = 'buy' AND t BETWEEN reached AND began + 604800 GROUP BY ALL
)
SELECT 1 AS step, 'click' AS action, count(DISTINCT (user_id, item_id)) AS paths, count(DISTINCT user_id) AS users
FROM clicked
UNION ALL SELECT 2, 'collect', count(DISTINCT (user_id, item_id)), count(DISTINCT user_id) FROM collected
UNION ALL SELECT 3, 'cart', count(DISTINCT (user_id, item_id)), count(DISTINCT user_id) FROM carted
UNION ALL SELECT 4, 'buy', count(DISTINCT (user_id, item_id)), count(DISTINCT user_id) FROM bought
