SELECT nullif(item_id, '') AS item_id, nullif(category, '') AS category, nullif(action, '') AS action,
    count(*) AS total_count
FROM user_behavior
GROUP BY 1, 2, 3
