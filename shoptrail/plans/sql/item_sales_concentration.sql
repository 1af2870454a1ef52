WITH ranked AS (
    SELECT item_id, count(*) AS buy_count, row_number() OVER sales AS rank, sum(count(*)) OVER sales AS running,
        sum(count(*)) OVER () AS total
    FROM user_behavior
    WHERE action = 'buy' AND item_id IS NOT NULL
    GROUP BY item_id
    WINDOW sales AS (ORDER BY count(*) DESC, item_id)
)
SELECT item_id, buy_count, rank, running / total AS cumulative_share,
    CASE WHEN (running - buy_count) * 100 < total * 80 THEN 'A'
        WHEN (running - buy_count) * 100 < total * 95 THEN 'B'
        ELSE 'C' END AS abc_class
FROM ranked
