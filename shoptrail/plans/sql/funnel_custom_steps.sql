WITH steps (step, event_type) AS (VALUES (1, 'view'), (2, 'click'), (3, 'signup'), (4, 'purchase')),
logged AS (
    SELECT *, CASE WHEN json_type(try_cast(props AS JSON), '/k') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(try_cast(props AS JSON) ->> '/k' AS BIGINT) END AS item
    FROM events LEFT JOIN steps USING (event_type)
),
hits AS (
    SELECT user_id, step FROM logged
    QUALIFY step = row_number() OVER (PARTITION BY user_id, item ORDER BY ts NULLS FIRST, event_id, step NULLS LAST)
),
counted AS (
    SELECT step, event_type, count(DISTINCT user_id) AS users, lag(users) OVER (ORDER BY step) AS before
    FROM steps LEFT JOIN hits USING (step)
    GROUP BY step, event_type
)
SELECT step, event_type, users, ((users * 20000 + before) // nullif(2 * before, 0)) / 100 AS step_rate FROM counted
