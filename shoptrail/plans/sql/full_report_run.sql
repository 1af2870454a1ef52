WITH loaded AS (
    SELECT *, CASE WHEN "timestamp" BETWEEN 0 AND 253402300799 THEN "timestamp" END AS t FROM $behavior_csv_load
)
SELECT 'action_totals' AS report, count(*) AS row_count FROM (SELECT DISTINCT action FROM loaded)
UNION ALL SELECT 'category_clicks', count(*) FROM (SELECT DISTINCT category FROM loaded WHERE action = 'click')
UNION ALL SELECT 'hourly_activity', count(*) FROM (SELECT DISTINCT t // 3600 % 24 FROM loaded)
UNION ALL SELECT 'top_buyers', least(count(*), 3) FROM (SELECT DISTINCT user_id FROM loaded WHERE action = 'buy')
UNION ALL SELECT 'funnel_conversion', 1
UNION ALL SELECT 'item_repurchase', count(*) FROM (SELECT DISTINCT item_id FROM loaded WHERE action = 'buy')
UNION ALL SELECT 'day2_retention', count(*) FROM (SELECT DISTINCT t // 86400 FROM loaded)
