SELECT (row_number() OVER (ORDER BY click_count DESC, category NULLS LAST))::INTEGER AS rank, category, click_count
FROM $category_clicks
QUALIFY rank <= 3
