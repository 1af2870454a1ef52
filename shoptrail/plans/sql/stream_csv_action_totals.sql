SELECT action, count(*) AS total_count FROM $behavior_csv_load GROUP BY ALL
