SELECT ['date_category', 'date', 'category', 'all'][grouping(day, category) + 1] AS level, day AS event_date, category,
    count(*) FILTER (action = 'click') AS clicks, count(*) FILTER (action = 'collect') AS collects,
    count(*) FILTER (action = 'cart') AS carts, count(*) FILTER (action = 'buy') AS buys,
    ((buys * 20000 + clicks) // nullif(2 * clicks, 0)) / 100 AS purchase_conversion_rate
FROM $timed_events
GROUP BY CUBE (day, category)
HAVING count(*) > 0
