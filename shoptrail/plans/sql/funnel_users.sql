SELECT count(DISTINCT user_id) FILTER (step = 1) AS click_user,
    count(DISTINCT user_id) FILTER (step = 2) AS collect_user,
    count(DISTINCT user_id) FILTER (step = 3) AS cart_user,
    count(DISTINCT user_id) FILTER (step = 4) AS buy_user
FROM $numbered_events
WHERE step = position
