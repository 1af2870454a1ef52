WITH windows AS (
    SELECT item_id, (t // 900 - unnest(range(4))) * 900 AS window_start FROM $messages
    WHERE action = 'click' AND item_id IS NOT NULL AND t IS NOT NULL
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, item_id))::INTEGER AS rank,
    item_id, count(*) AS click_count
FROM windows
GROUP BY window_start, item_id
QUALIFY rank <= 3
