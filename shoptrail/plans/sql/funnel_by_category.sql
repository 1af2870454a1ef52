SELECT category,
    count(DISTINCT user_id) FILTER (step = 1 AND position = 1) AS click_user,
    count(DISTINCT user_id) FILTER (step = 2 AND position = 2) AS collect_user,
    count(DISTINCT user_id) FILTER (step = 3 AND position = 3) AS cart_user,
    count(DISTINCT user_id) FILTER (step = 4 AND position = 4) AS buy_user,
    ((buy_user * 20000 + click_user) // nullif(2 * click_user, 0)) / 100 AS overall_conversion
FROM $numbered_events
GROUP BY category
