WITH taken AS (SELECT DISTINCT user_id, item_id, action, t FROM $complete_events WHERE action IN ('buy', 'refund')),
stacked AS (
    SELECT *, sum(if(action = 'buy', 1, -1)) OVER (PARTITION BY user_id, item_id ORDER BY t, action) AS unsettled
    FROM taken
)
SELECT earlier.item_id, count(*) AS purchases, count(*) FILTER (later.t - earlier.t <= 1209600) AS refunded,
    ((refunded * 20000 + purchases) // nullif(2 * purchases, 0)) / 100 AS refund_rate
FROM (FROM stacked WHERE action = 'buy') AS earlier
ASOF LEFT JOIN (FROM stacked WHERE action = 'refund') AS later
    ON earlier.user_id = later.user_id AND earlier.item_id = later.item_id
    AND earlier.unsettled = later.unsettled + 1 AND earlier.t <= later.t
GROUP BY earlier.item_id
