SELECT t // 3600 * 3600 AS hour_start, category, count(*) AS event_count,
    count(*) FILTER (action = 'click') AS clicks, count(*) FILTER (action = 'buy') AS buys,
    ((buys * 20000 + clicks) // nullif(2 * clicks, 0)) / 100 AS purchase_conversion_rate
FROM $messages
WHERE t IS NOT NULL
GROUP BY hour_start, category
