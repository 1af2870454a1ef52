WITH purchases AS $purchases
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS shared_buyers,
    count(*) / a.buyers AS confidence_ab, count(*) / b.buyers AS confidence_ba,
    count(*) * (SELECT count(DISTINCT user_id) FROM purchases) / (a.buyers * b.buyers) AS lift
FROM purchases AS a
JOIN purchases AS b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.buyers, b.buyers
HAVING count(*) >= 3
