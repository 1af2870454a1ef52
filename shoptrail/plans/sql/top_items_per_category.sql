WITH items AS (
    SELECT category, item_id, count(*) FILTER (action = 'buy') AS buy_count,
        count(*) FILTER (action = 'click') AS click_count
    FROM user_behavior
    WHERE item_id IS NOT NULL
    GROUP BY ALL
)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY buy_count DESC, item_id))::INTEGER AS rank,
    item_id, buy_count, click_count,
    ((buy_count * 20000 + click_count) // nullif(2 * click_count, 0)) / 100 AS purchase_conversion_rate
FROM items
WHERE buy_count > 0
QUALIFY rank <= 10
