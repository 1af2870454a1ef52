SELECT request_date,
    (row_number() OVER (PARTITION BY request_date ORDER BY request_count DESC, video_id))::INTEGER AS rank,
    video_id, request_count, request_count / sum(request_count) OVER (PARTITION BY request_date) AS share
FROM $stream_video_traffic
QUALIFY rank <= 3
