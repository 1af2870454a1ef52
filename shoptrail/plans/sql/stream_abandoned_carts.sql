WITH messages AS $messages
SELECT DISTINCT user_id, item_id, t AS cart_time
FROM messages AS cart
WHERE action = 'cart' AND user_id IS NOT NULL AND item_id IS NOT NULL AND t IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM messages AS buy
    WHERE buy.action = 'buy' AND buy.user_id = cart.user_id AND buy.item_id = cart.item_id
        AND buy.t - cart.t BETWEEN 0 AND 3600
)
