SELECT action, next_action, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY action) AS share
FROM (
    SELECT lag(next_action) OVER (PARTITION BY user_id, item_id ORDER BY t, step) AS action, next_action
    FROM (
        SELECT DISTINCT user_id, item_id, t, action AS next_action,
            list_position(['click', 'collect', 'cart', 'buy'], action) AS step
        FROM $complete_events
    )
    WHERE step IS NOT NULL
)
GROUP BY action, next_action
