SELECT item_id,
    count(*) AS visits, count(*) FILTER (event_count = 1) AS bounces, count(*) FILTER (buy_count > 0) AS buying_visits,
    ((bounces * 20000 + visits) // nullif(2 * visits, 0)) / 100 AS bounce_rate,
    ((buying_visits * 20000 + visits) // nullif(2 * visits, 0)) / 100 AS visit_conversion_rate
FROM (
    SELECT first(item_id ORDER BY t, item_id) FILTER (item_id IS NOT NULL) AS item_id,
        count(*) AS event_count, count(*) FILTER (action = 'buy') AS buy_count
    FROM $visit_events
    GROUP BY user_id, visit
)
GROUP BY item_id
