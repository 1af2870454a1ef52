SELECT video_id, count(*) AS request_count, count(DISTINCT ip) AS visitors,
    coalesce(sum(traffic), 0)::BIGINT AS total_traffic
FROM $requests
WHERE video_id IS NOT NULL
GROUP BY ALL
