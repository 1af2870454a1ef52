SELECT category, count(*) AS click_count FROM user_behavior WHERE action = 'click' GROUP BY ALL
