WITH weeks AS (
    SELECT *, lag(week_start) OVER (PARTITION BY user_id ORDER BY week_start) AS previous
    FROM (SELECT DISTINCT user_id, date_trunc('week', day)::DATE AS week_start FROM $user_days)
),
counted AS (
    SELECT week_start, count(*) AS active_users, count(*) FILTER (previous IS NULL) AS new_users,
        count(*) FILTER (week_start - previous = 7) AS retained_users,
        count(*) FILTER (week_start - previous > 7) AS returning_users
    FROM weeks
    GROUP BY week_start
)
SELECT this.*, coalesce(before.active_users, 0) - this.retained_users AS lost_users
FROM counted AS this
LEFT JOIN counted AS before ON before.week_start = this.week_start - 7
