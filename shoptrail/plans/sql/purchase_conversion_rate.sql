SELECT ((buys * 20000 + clicks) // nullif(2 * clicks, 0)) / 100 AS purchase_conversion_rate
FROM (SELECT count(*) FILTER (action = 'buy') AS buys, count(*) FILTER (action = 'click') AS clicks FROM user_behavior)
