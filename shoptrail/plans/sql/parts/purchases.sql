-- The distinct pairs of a known buyer and a known item, with the item's number of buyers.
SELECT *, count(*) OVER (PARTITION BY item_id) AS buyers
FROM (
    SELECT DISTINCT user_id, item_id FROM user_behavior
    WHERE action = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL
)
