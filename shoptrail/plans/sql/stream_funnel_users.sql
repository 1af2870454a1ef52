WITH hits AS (
    SELECT user_id, list_position(['click', 'collect', 'cart', 'buy'], action) AS step FROM $messages
    QUALIFY step = row_number() OVER (PARTITION BY user_id, item_id ORDER BY "timestamp" NULLS FIRST, step NULLS LAST)
)
SELECT count(DISTINCT user_id) FILTER (step = 1) AS click_user,
    count(DISTINCT user_id) FILTER (step = 2) AS collect_user,
    count(DISTINCT user_id) FILTER (step = 3) AS cart_user,
    count(DISTINCT user_id) FILTER (step = 4) AS buy_user
FROM hits
