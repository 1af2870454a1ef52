WITH RECURSIVE entries AS (
    SELECT user_id, category, min(t) AS entered FROM $timed_events
    WHERE action = 'buy' AND user_id IS NOT NULL AND category IS NOT NULL AND t IS NOT NULL
    GROUP BY user_id, category
),
chains AS (
    SELECT user_id, [category] AS categories, entered AS reached FROM entries
    UNION ALL
    SELECT user_id, list_append(categories, category), entered FROM chains JOIN entries USING (user_id)
    WHERE entered > reached AND len(categories) < 4
)
SELECT categories, count(*) AS buyers
FROM chains
WHERE len(categories) >= 2
GROUP BY categories
HAVING count(*) >= 3 AND 200 * count(*) >= (SELECT count(DISTINCT user_id) FROM entries)
