SELECT tname, avg(view_count) AS avg_view_count,
       row_number() OVER (ORDER BY avg(view_count) DESC NULLS LAST, tname NULLS LAST)::INT AS place
FROM weekly_videos GROUP BY tname
