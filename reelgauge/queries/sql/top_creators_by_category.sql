SELECT tname,
       row_number() OVER (PARTITION BY tname
           ORDER BY sum(view_count) DESC NULLS LAST, owner_name NULLS LAST)::INT AS place,
       owner_name, sum(view_count)::BIGINT AS total_views, count(*) AS video_count
FROM weekly_videos GROUP BY tname, owner_name
QUALIFY place <= 10
