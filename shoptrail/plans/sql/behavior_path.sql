SELECT user_id, item_id, action, "timestamp", position::INTEGER AS action_order FROM $numbered_events
