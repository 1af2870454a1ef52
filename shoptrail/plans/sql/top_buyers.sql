SELECT user_id, sum(buy_times)::BIGINT AS buy_count
FROM $item_user_buys
GROUP BY ALL
ORDER BY buy_count DESC, user_id NULLS LAST
LIMIT 3
