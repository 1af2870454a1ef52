SELECT received_at // 3600 * 3600 AS hour_start, count(*) AS received, count(*) FILTER (delay IS NULL) AS untimed,
    count(*) FILTER (delay > 3600) AS over_an_hour_late, count(*) FILTER (delay > 86400) AS over_a_day_late,
    max(delay) AS longest_delay
FROM (
    SELECT received_at, received_at - CASE WHEN "timestamp" BETWEEN 0 AND 253402300799 THEN "timestamp" END AS delay
    FROM behavior_feed
    WHERE received_at BETWEEN 0 AND 253402300799
)
GROUP BY hour_start
