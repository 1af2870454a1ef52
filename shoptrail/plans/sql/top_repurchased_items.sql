SELECT (row_number() OVER (ORDER BY repurchase_rate DESC NULLS LAST, item_id NULLS LAST))::INTEGER AS rank, *
FROM $item_repurchase
QUALIFY rank <= 10
