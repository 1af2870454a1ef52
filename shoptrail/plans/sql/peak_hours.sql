SELECT * FROM $hourly_activity
QUALIFY total_behavior_count >= 8000 OR total_behavior_count = max(total_behavior_count) OVER ()
