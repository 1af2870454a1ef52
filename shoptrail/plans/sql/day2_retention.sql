WITH days AS (SELECT DISTINCT user_id, day FROM $timed_events)
SELECT today.day AS active_date, count(today.user_id) AS current_active_user, count(before.user_id) AS retained_user,
    ((retained_user * 20000 + current_active_user) // nullif(2 * current_active_user, 0)) / 100 AS day2_retention_rate
FROM days AS today
LEFT JOIN days AS before ON before.user_id = today.user_id AND before.day = today.day - 1
GROUP BY today.day
