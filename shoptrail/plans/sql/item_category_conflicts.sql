SELECT item_id, count(*) AS categories, first(category ORDER BY events DESC, category) AS main_category,
    sum(events)::BIGINT AS event_count, event_count - max(events) AS stray_events
FROM (
    SELECT item_id, category, count(*) AS events FROM user_behavior
    WHERE item_id IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)
GROUP BY item_id
HAVING categories > 1
