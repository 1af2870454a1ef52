WITH assured AS (
    SELECT * EXCLUDE (n, p),
        100 * (p + 1.96 ^ 2 / (2 * n) - 1.96 * sqrt(p * (1 - p) / n + 1.96 ^ 2 / (4 * n * n))) / (1 + 1.96 ^ 2 / n)
            AS assured_rate
    FROM (SELECT *, total_buy_user AS n, repurchase_user / total_buy_user AS p FROM $item_repurchase)
    WHERE repurchase_user > 0
)
SELECT (row_number() OVER (ORDER BY assured_rate DESC, item_id NULLS LAST))::INTEGER AS rank, *
FROM assured
QUALIFY rank <= 10
