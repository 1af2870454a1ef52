WITH zoned AS (
    SELECT user_id, t, unnest(['UTC', 'Asia/Shanghai', 'Europe/Berlin']) AS time_zone FROM $timed_events
    WHERE t IS NOT NULL
)
SELECT time_zone, isodow(wall_clock)::INTEGER AS weekday, strftime(wall_clock, '%H') AS hour,
    count(*) AS event_count, count(DISTINCT user_id) AS users
FROM (SELECT *, timezone(time_zone, to_timestamp(t)) AS wall_clock FROM zoned)
GROUP BY ALL
