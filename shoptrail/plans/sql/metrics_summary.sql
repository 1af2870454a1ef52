SELECT 'conversion' AS metric, NULL::VARCHAR AS subject, purchase_conversion_rate AS value
FROM $purchase_conversion_rate
UNION ALL SELECT 'category_clicks', category, click_count FROM $category_clicks
UNION ALL SELECT 'hourly_events', hour, total_behavior_count FROM $hourly_activity
UNION ALL SELECT 'top_buyer', user_id, buy_count FROM $top_buyers
UNION ALL SELECT 'repurchase', item_id, repurchase_rate FROM $top_repurchased_items
UNION ALL SELECT 'retention', active_date::VARCHAR, day2_retention_rate FROM $latest_retention
UNION ALL SELECT 'funnel', unnest(['collect', 'cart', 'buy', 'overall']),
    unnest([click_to_collect, collect_to_cart, cart_to_buy, overall_conversion])
FROM $funnel_conversion
