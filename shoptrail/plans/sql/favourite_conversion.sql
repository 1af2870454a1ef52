WITH taken AS (SELECT DISTINCT user_id, item_id, action, t FROM $complete_events)
SELECT earlier.item_id, count(*) AS favourites, count(*) FILTER (later.t - earlier.t <= 604800) AS bought,
    ((bought * 20000 + favourites) // nullif(2 * favourites, 0)) / 100 AS favourite_conversion_rate
FROM (FROM taken WHERE action = 'collect') AS earlier
ASOF LEFT JOIN (FROM taken WHERE action = 'buy') AS later
    ON earlier.user_id = later.user_id AND earlier.item_id = later.item_id AND earlier.t <= later.t
GROUP BY earlier.item_id
