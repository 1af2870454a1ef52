SELECT user_id, item_id, action, (step = position)::INTEGER AS is_valid_funnel
FROM $numbered_events
WHERE step IS NOT NULL
