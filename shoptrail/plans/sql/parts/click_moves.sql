-- How often users click one item right after another, within half an hour.
SELECT item_id, next_item_id, count(*) AS moves
FROM (
    SELECT item_id, lead(item_id) OVER clicks AS next_item_id, lead(t) OVER clicks - t AS pause
    FROM (SELECT DISTINCT user_id, t, item_id FROM $complete_events WHERE action = 'click')
    WINDOW clicks AS (PARTITION BY user_id ORDER BY t, item_id)
)
WHERE item_id <> next_item_id AND pause <= 1800
GROUP BY ALL
