SELECT day AS event_date, count(*) AS total_rows,
    count(*) FILTER (coalesce(user_id, '') = '') AS missing_user,
    count(*) FILTER (coalesce(item_id, '') = '') AS missing_item,
    count(*) FILTER (coalesce(category, '') = '') AS missing_category,
    count(*) FILTER (coalesce(action, '') NOT IN ('click', 'collect', 'cart', 'buy')) AS unknown_action,
    count(*) - count(DISTINCT (user_id, item_id, action, "timestamp", category)) AS repeated_rows
FROM $timed_events
GROUP BY day
