WITH buys AS (
    SELECT item_id, user_id, count(*) AS buy_times
    FROM (SELECT item_id, user_id, action FROM user_behavior UNION ALL SELECT item_id, user_id, action FROM $messages)
    WHERE action = 'buy'
    GROUP BY ALL
)
SELECT item_id, count(user_id) AS total_buy_user, count(user_id) FILTER (buy_times >= 2) AS repurchase_user,
    ((repurchase_user * 20000 + total_buy_user) // nullif(2 * total_buy_user, 0)) / 100 AS repurchase_rate
FROM buys
GROUP BY item_id
