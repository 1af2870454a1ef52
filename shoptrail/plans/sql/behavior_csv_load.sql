SELECT nullif(fields[1], '') AS user_id, nullif(fields[2], '') AS item_id, nullif(fields[3], '') AS action,
    CASE WHEN regexp_full_match(fields[4], '[+-]?[0-9]+') THEN try_cast(fields[4] AS BIGINT) END AS "timestamp",
    nullif(fields[5], '') AS category
FROM $csv_lines
WHERE NOT is_blank
