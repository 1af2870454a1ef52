SELECT item_id, count(*) AS carts, count(*) FILTER (NOT bought) AS abandoned,
    ((abandoned * 20000 + carts) // nullif(2 * carts, 0)) / 100 AS abandonment_rate
FROM $cart_outcomes
GROUP BY item_id
