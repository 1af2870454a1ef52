SELECT item_id, user_id, count(*) AS buy_times FROM user_behavior WHERE action = 'buy' GROUP BY ALL
