WITH users AS (
    SELECT count(DISTINCT day) AS active_days, count(*) FILTER (action = 'buy') AS own_buys,
        count(DISTINCT [item_id]) FILTER (action = 'buy') AS items
    FROM $timed_events
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT active_days, count(*) AS users, count(*) FILTER (own_buys > 0) AS buyers,
    count(*) FILTER (own_buys > items) AS repeat_buyers, sum(own_buys)::BIGINT AS buys
FROM users
GROUP BY active_days
