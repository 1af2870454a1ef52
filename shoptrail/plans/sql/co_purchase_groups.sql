WITH RECURSIVE purchases AS $purchases,
links AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b
    FROM purchases AS a
    JOIN purchases AS b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id, a.buyers, b.buyers
    HAVING count(*) >= 2 AND 5 * count(*) >= a.buyers + b.buyers - count(*)
),
reachable AS (
    SELECT DISTINCT item_id, item_id AS relative FROM purchases
    UNION
    SELECT item_id, item_b FROM reachable JOIN links ON item_a = relative
)
SELECT item_id, min(relative) AS group_id, count(*) AS group_size FROM reachable GROUP BY item_id
