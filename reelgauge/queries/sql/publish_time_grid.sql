SELECT iso_weekday, local_hour, count(aid) AS video_count, avg(view_count) AS avg_view_count,
       median(view_count::DOUBLE) AS median_view_count
FROM (SELECT (range // 24 + 1)::INT AS iso_weekday, (range % 24)::INT AS local_hour FROM range(168))
LEFT JOIN (SELECT aid, view_count, make_timestamp((seconds + 8 * 3600) * 1000000) AS clock FROM {{dated_videos}})
       ON isodow(clock) = iso_weekday AND hour(clock) = local_hour
GROUP BY iso_weekday, local_hour
