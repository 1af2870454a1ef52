SELECT lpad((t // 3600 % 24)::VARCHAR, 2, '0') AS hour, count(*) AS total_behavior_count
FROM $timed_events
GROUP BY ALL
