WITH daily AS (
    SELECT day AS event_date, item_id, count(*) AS click_count FROM $timed_events
    WHERE action = 'click' AND item_id IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT this.*, coalesce(sum(before.click_count), 0)::BIGINT AS previous_clicks
    FROM daily AS this
    LEFT JOIN daily AS before ON before.item_id = this.item_id AND this.event_date - before.event_date BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT *, 7 * click_count / nullif(previous_clicks, 0) AS growth
FROM compared
WHERE click_count >= 10 AND 7 * click_count >= 3 * previous_clicks
