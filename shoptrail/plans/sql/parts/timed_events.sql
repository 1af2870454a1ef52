-- The click stream with `t`, its timestamp if that lies in the years 1970 to 9999, and the UTC `day` of that.
SELECT *, DATE '1970-01-01' + (t // 86400)::INTEGER AS day
FROM (SELECT *, CASE WHEN "timestamp" BETWEEN 0 AND 253402300799 THEN "timestamp" END AS t FROM user_behavior)
