SELECT day AS event_date, count(*) AS buyers, count(*) FILTER (day = first_day) AS new_buyers,
    buyers - new_buyers AS returning_buyers,
    ((returning_buyers * 20000 + buyers) // nullif(2 * buyers, 0)) / 100 AS returning_rate
FROM (
    SELECT DISTINCT user_id, day, min(day) OVER (PARTITION BY user_id) AS first_day FROM $timed_events
    WHERE action = 'buy' AND user_id IS NOT NULL AND day IS NOT NULL
)
GROUP BY day
