WITH members AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS cohort_date FROM $user_days),
sizes AS (SELECT cohort_date, count(DISTINCT user_id) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_date, (day - cohort_date)::INTEGER AS day_offset, count(*) AS active_users, cohort_size,
    ((active_users * 20000 + cohort_size) // nullif(2 * cohort_size, 0)) / 100 AS retention_rate
FROM members JOIN sizes USING (cohort_date)
GROUP BY cohort_date, day, cohort_size
