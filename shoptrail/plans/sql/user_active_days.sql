SELECT DISTINCT user_id, day AS active_date FROM $timed_events
