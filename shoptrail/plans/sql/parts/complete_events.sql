-- The events that have a user, an item and a valid time.
SELECT * FROM $timed_events WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND t IS NOT NULL
