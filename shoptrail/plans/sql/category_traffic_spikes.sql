WITH hours AS (
    SELECT category, t // 3600 * 3600 AS hour_start, count(*) AS event_count FROM $timed_events
    WHERE category IS NOT NULL AND t IS NOT NULL
    GROUP BY ALL
)
SELECT this.category, this.hour_start, this.event_count, median(coalesce(before.event_count, 0))::BIGINT AS usual_count
FROM (SELECT *, unnest(range(1, 8)) AS days_ago FROM hours) AS this
LEFT JOIN hours AS before ON before.category = this.category AND before.hour_start = this.hour_start - 86400 * days_ago
GROUP BY ALL
HAVING usual_count > 0 AND this.event_count >= 10 AND this.event_count > 3 * usual_count
