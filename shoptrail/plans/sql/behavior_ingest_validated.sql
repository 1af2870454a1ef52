SELECT line_id,
    CASE WHEN is_blank THEN 'blank'
        WHEN NOT is_well_formed THEN 'malformed'
        WHEN is_header THEN 'header'
        WHEN fields[1] = '' OR fields[2] = '' THEN 'missing_id'
        WHEN fields[3] NOT IN ('click', 'collect', 'cart', 'buy') THEN 'bad_action'
        WHEN t IS NULL OR t NOT BETWEEN 0 AND 253402300799 THEN 'bad_timestamp'
        ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN DATE '1970-01-01' + (t // 86400)::INTEGER END AS event_date
FROM (
    SELECT *, CASE WHEN regexp_full_match(fields[4], '[+-]?[0-9]+') THEN try_cast(fields[4] AS BIGINT) END AS t
    FROM $csv_lines
)
