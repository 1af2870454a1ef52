SELECT *, lag(active_date) OVER (PARTITION BY user_id ORDER BY active_date NULLS FIRST) AS prev_active_date
FROM $user_active_days
