SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS event_count,
    count(*) FILTER (action = 'buy') AS buy_count, count(DISTINCT item_id) AS item_count
FROM $visit_events
GROUP BY user_id, visit
