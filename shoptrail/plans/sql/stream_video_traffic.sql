SELECT request_date, video_id, count(*) AS request_count, coalesce(sum(traffic), 0)::BIGINT AS total_traffic
FROM $requests
WHERE request_date IS NOT NULL AND video_id IS NOT NULL
GROUP BY ALL
