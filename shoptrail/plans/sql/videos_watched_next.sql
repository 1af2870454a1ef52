WITH views AS (
    SELECT DISTINCT ip, epoch(request_date + time_of_day) AS t, video_id FROM $requests
    WHERE ip IS NOT NULL AND t IS NOT NULL AND video_id IS NOT NULL
),
neighbours AS (
    SELECT video_id, lead(video_id) OVER own AS next_video_id, lead(t) OVER own - t AS pause FROM views
    WINDOW own AS (PARTITION BY ip ORDER BY t, video_id)
)
SELECT video_id, (row_number() OVER (PARTITION BY video_id ORDER BY count(*) DESC, next_video_id))::INTEGER AS rank,
    next_video_id, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY video_id) AS share
FROM neighbours
WHERE video_id <> next_video_id AND pause <= 1800
GROUP BY video_id, next_video_id
QUALIFY rank <= 3
