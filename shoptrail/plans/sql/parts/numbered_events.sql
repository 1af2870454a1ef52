-- The click stream with each event's funnel `step` and its `position` in the user's path on the item.
SELECT *, row_number() OVER (
    PARTITION BY user_id, item_id
    ORDER BY "timestamp" NULLS FIRST, step NULLS LAST, action NULLS LAST, category NULLS LAST
) AS position
FROM (SELECT *, list_position(['click', 'collect', 'cart', 'buy'], action) AS step FROM user_behavior)
