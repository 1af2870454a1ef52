WITH lines AS $csv_lines,
named AS (
    SELECT data.file_name,
        map(
            coalesce(header.fields, ['user_id', 'item_id', 'action', 'timestamp', 'category']),
            [nullif(field, '') FOR field IN list_resize(data.fields, 5)]
        ) AS field
    FROM lines AS data
    LEFT JOIN lines AS header ON header.file_name = data.file_name AND header.line_no = 1 AND header.is_header
    WHERE NOT data.is_blank AND NOT data.is_header
)
SELECT file_name, field['user_id'] AS user_id, field['item_id'] AS item_id, field['action'] AS action,
    CASE WHEN regexp_full_match(field['timestamp'], '[+-]?[0-9]+')
        THEN try_cast(field['timestamp'] AS BIGINT) END AS "timestamp",
    field['category'] AS category
FROM named
