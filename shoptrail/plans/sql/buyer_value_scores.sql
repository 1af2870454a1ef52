SELECT user_id, max(t) AS last_buy_time, count(*) AS buy_count,
    (1 + 5 * (rank() OVER (ORDER BY max(t)) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY count(*)) - 1) // count(*) OVER ())::INTEGER AS frequency_score
FROM $timed_events
WHERE action = 'buy' AND user_id IS NOT NULL AND t IS NOT NULL
GROUP BY user_id
