SELECT *, CASE WHEN "timestamp" BETWEEN 0 AND 253402300799
    THEN DATE '1970-01-01' + ("timestamp" // 86400)::INTEGER END AS event_date
FROM behavior_feed
QUALIFY row_number() OVER (
    PARTITION BY message_id
    ORDER BY received_at, user_id NULLS FIRST, item_id NULLS FIRST, action NULLS FIRST, "timestamp" NULLS FIRST,
        category NULLS FIRST
) = 1
