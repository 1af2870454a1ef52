-- The feed without further copies, with `t` and `day` as for the click stream.
SELECT DISTINCT * EXCLUDE (received_at), DATE '1970-01-01' + (t // 86400)::INTEGER AS day
FROM (SELECT *, CASE WHEN "timestamp" BETWEEN 0 AND 253402300799 THEN "timestamp" END AS t FROM behavior_feed)
