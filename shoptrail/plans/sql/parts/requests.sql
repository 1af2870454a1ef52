-- The log lines of five fields, with each field's value if it can be read.
SELECT line_id,
    CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f[1] >= '1970'
        THEN try_cast(f[1] AS DATE) END AS request_date,
    CASE WHEN regexp_full_match(f[2], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        THEN try_cast(f[2] AS TIME) END AS time_of_day,
    nullif(f[3], '-') AS url,
    CASE WHEN regexp_full_match(f[4], '[0-9]{1,10}') THEN try_cast(f[4] AS BIGINT) END AS traffic,
    nullif(f[5], '-') AS ip,
    nullif(regexp_extract(f[3], '/video/([0-9]+)', 1), '') AS video_id
FROM (SELECT line_id, regexp_extract_all(line, '[^ \t]+') AS f FROM access_lines)
WHERE len(f) = 5
