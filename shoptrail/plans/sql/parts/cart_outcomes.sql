-- The distinct carts, and whether their user bought the item within a day.
WITH taken AS (SELECT DISTINCT user_id, item_id, action, t FROM $complete_events)
SELECT user_id, item_id, t AS cart_time, EXISTS (
    SELECT 1 FROM taken AS buy
    WHERE buy.action = 'buy' AND buy.user_id = cart.user_id AND buy.item_id = cart.item_id
        AND buy.t - cart.t BETWEEN 0 AND 86400
) AS bought
FROM taken AS cart
WHERE action = 'cart'
