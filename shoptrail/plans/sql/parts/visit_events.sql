-- The events of known users with the number of their `visit`, which ends after 30 minutes of silence.
SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY t) AS visit
FROM (
    SELECT *, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > 1800 AS opens FROM $timed_events
    WHERE user_id IS NOT NULL AND t IS NOT NULL
)
