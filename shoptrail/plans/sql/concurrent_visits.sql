WITH visits AS (SELECT min(t) AS opens, max(t) AS closes FROM $visit_events GROUP BY user_id, visit),
seconds AS (
    SELECT t, count(*) AS open_visits, count(*) FILTER (t = opens OR t % 3600 = 0) AS first_seen
    FROM (SELECT opens, unnest(generate_series(opens, closes)) AS t FROM visits)
    GROUP BY t
)
SELECT t // 3600 * 3600 AS hour_start, sum(first_seen)::BIGINT AS visits, max(open_visits) AS peak_visits,
    first(t ORDER BY open_visits DESC, t) AS peak_time, sum(open_visits) / 3600 AS mean_visits
FROM seconds
GROUP BY hour_start
