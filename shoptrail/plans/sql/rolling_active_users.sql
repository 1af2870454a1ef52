WITH days AS $user_days
SELECT active_date, count(DISTINCT user_id) FILTER (day = active_date) AS users_1d,
    count(DISTINCT user_id) FILTER (day > active_date - 7) AS users_7d, count(DISTINCT user_id) AS users_30d,
    users_1d / users_30d AS stickiness
FROM (SELECT DISTINCT day AS active_date FROM days)
JOIN days ON day BETWEEN active_date - 29 AND active_date
GROUP BY active_date
