SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY moves DESC, next_item_id))::INTEGER AS rank,
    next_item_id, moves, moves / sum(moves) OVER (PARTITION BY item_id) AS share
FROM $click_moves
QUALIFY rank <= 5
