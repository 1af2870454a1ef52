SELECT * FROM $day2_retention ORDER BY active_date DESC NULLS LAST LIMIT 10
