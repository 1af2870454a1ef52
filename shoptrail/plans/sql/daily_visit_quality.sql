SELECT DATE '1970-01-01' + (session_start // 86400)::INTEGER AS visit_date,
    count(*) AS visits, count(*) FILTER (event_count = 1) AS bounces, count(*) FILTER (buy_count > 0) AS buying_visits,
    ((bounces * 20000 + visits) // nullif(2 * visits, 0)) / 100 AS bounce_rate,
    ((buying_visits * 20000 + visits) // nullif(2 * visits, 0)) / 100 AS visit_conversion_rate,
    avg(session_end - session_start) AS mean_seconds
FROM $user_sessions
GROUP BY visit_date
