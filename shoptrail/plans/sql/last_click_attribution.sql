WITH taken AS $complete_events,
clicks AS (SELECT user_id, t, min(item_id) AS item_id FROM taken WHERE action = 'click' GROUP BY ALL),
credits AS (
    SELECT CASE WHEN buy.t - click.t <= 86400 THEN click.item_id END AS item_id, buy.item_id AS bought
    FROM (SELECT * FROM taken WHERE action = 'buy') AS buy
    ASOF LEFT JOIN clicks AS click ON buy.user_id = click.user_id AND buy.t >= click.t
)
SELECT item_id, count(*) AS credited_buys, count(*) FILTER (bought = item_id) AS same_item_buys
FROM credits
GROUP BY item_id
