WITH dates AS (
    SELECT item_id, day, category
    FROM (SELECT item_id, day, category FROM $timed_events UNION ALL SELECT item_id, day, category FROM $messages)
    WHERE item_id IS NOT NULL AND day IS NOT NULL AND category IS NOT NULL
    GROUP BY item_id, day, category
    QUALIFY row_number() OVER (PARTITION BY item_id, day ORDER BY count(*) DESC, category) = 1
),
starts AS (FROM dates QUALIFY category IS DISTINCT FROM lag(category) OVER (PARTITION BY item_id ORDER BY day))
SELECT item_id, (row_number() OVER periods)::INTEGER AS version, category, day AS valid_from,
    lead(day) OVER periods AS valid_to
FROM starts
WINDOW periods AS (PARTITION BY item_id ORDER BY day)
