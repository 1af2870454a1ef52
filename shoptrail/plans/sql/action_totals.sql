SELECT action, count(*) AS total_count FROM user_behavior GROUP BY ALL
