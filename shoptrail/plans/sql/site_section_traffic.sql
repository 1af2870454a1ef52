SELECT CASE WHEN starts_with(url, 'http://') OR starts_with(url, 'https://')
        THEN split_part(split_part(split_part(url, '?', 1), '#', 1), '/', 4) END AS section,
    count(*) AS request_count, count(DISTINCT ip) AS visitors, coalesce(sum(traffic), 0)::BIGINT AS total_traffic
FROM $requests
GROUP BY ALL
