WITH minutes AS (
    SELECT user_id,
        count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS peak_events,
        t AS peak_start, count(*) OVER (PARTITION BY user_id) AS total_events
    FROM (SELECT DISTINCT user_id, item_id, action, t FROM $timed_events WHERE user_id IS NOT NULL AND t IS NOT NULL)
)
SELECT * FROM minutes
WHERE peak_events >= 30
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY peak_events DESC, peak_start) = 1
