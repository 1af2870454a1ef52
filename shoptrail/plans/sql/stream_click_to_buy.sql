WITH messages AS $messages
SELECT DISTINCT user_id, item_id, click.t AS click_time, buy.t AS buy_time, buy.t - click.t AS delay_seconds
FROM messages AS click JOIN messages AS buy USING (user_id, item_id)
WHERE click.action = 'click' AND buy.action = 'buy' AND buy.t - click.t BETWEEN 0 AND 3600
