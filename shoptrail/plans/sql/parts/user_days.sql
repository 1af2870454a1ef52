-- The distinct dates of known users.
SELECT DISTINCT user_id, day FROM $timed_events WHERE user_id IS NOT NULL AND day IS NOT NULL
