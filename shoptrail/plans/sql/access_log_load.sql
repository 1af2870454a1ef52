WITH requests AS (SELECT *, epoch(request_date + time_of_day)::BIGINT AS request_time FROM $requests)
SELECT line.line_id,
    CASE WHEN request.line_id IS NULL THEN 'malformed' WHEN ok.line_id IS NULL THEN 'bad_time' ELSE 'ok' END AS status,
    ok.request_time, ok.url, ok.traffic, ok.ip, ok.video_id
FROM access_lines AS line
LEFT JOIN requests AS request ON request.line_id = line.line_id
LEFT JOIN requests AS ok ON ok.line_id = line.line_id AND ok.request_time IS NOT NULL
