WITH lines AS $csv_lines,
named AS (
    SELECT data.*,
        map(
            coalesce(header.fields, ['user_id', 'item_id', 'action', 'timestamp', 'category']),
            [nullif(field, '') FOR field IN list_resize(data.fields, 5)]
        ) AS field
    FROM lines AS data
    LEFT JOIN lines AS header ON header.file_name = data.file_name AND header.line_no = 1 AND header.is_header
    WHERE NOT data.is_blank
),
judged AS (
    SELECT file_name, field,
        CASE WHEN regexp_full_match(field['timestamp'], '[+-]?[0-9]+')
            THEN try_cast(field['timestamp'] AS BIGINT) END AS t,
        CASE WHEN NOT is_well_formed THEN 'malformed'
            WHEN is_header THEN 'header'
            WHEN field['user_id'] IS NULL OR field['item_id'] IS NULL THEN 'missing_id'
            WHEN coalesce(field['action'], '') NOT IN ('click', 'collect', 'cart', 'buy') THEN 'bad_action'
            WHEN t IS NULL OR t NOT BETWEEN 0 AND 253402300799 THEN 'bad_timestamp'
            ELSE 'ok' END AS status
    FROM named
)
SELECT file_name, status, field['user_id'] AS user_id, field['item_id'] AS item_id, field['action'] AS action,
    t AS "timestamp", field['category'] AS category, DATE '1970-01-01' + (t // 86400)::INTEGER AS event_date
FROM judged WHERE status = 'ok'
UNION ALL BY NAME SELECT file_name, status FROM judged WHERE status <> 'ok'
