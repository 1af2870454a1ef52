SELECT day AS event_date, category, action, count(*) AS total_count
FROM (SELECT day, category, action FROM $timed_events UNION ALL SELECT day, category, action FROM $messages)
GROUP BY ALL
