-- A day has 288 intervals, so the 95th percentile is the 15th busiest.
SELECT request_date, sum(traffic) / 86400 AS mean_rate,
    coalesce(list(traffic ORDER BY traffic DESC)[15], 0) / 300 AS p95_rate,
    max(traffic) / 300 AS peak_rate, first(start ORDER BY traffic DESC, start) AS peak_start
FROM (
    SELECT request_date, epoch(request_date + time_of_day)::BIGINT // 300 * 300 AS start, sum(traffic) AS traffic
    FROM $requests
    WHERE start IS NOT NULL AND traffic IS NOT NULL
    GROUP BY ALL
)
GROUP BY request_date
