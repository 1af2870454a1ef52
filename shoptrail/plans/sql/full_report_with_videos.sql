WITH videos AS (SELECT *, row_number() OVER (ORDER BY request_count DESC, video_id) AS place FROM $popular_videos)
SELECT 'report' AS kind, report AS name, row_count AS value, NULL::INTEGER AS rank FROM $full_report_run
UNION ALL SELECT 'report', 'popular_videos', count(*), NULL FROM videos
UNION ALL SELECT 'top_video', video_id, request_count, place::INTEGER FROM videos WHERE place <= 10
