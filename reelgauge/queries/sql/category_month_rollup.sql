SELECT ['category_month', 'category', 'month', 'all'][grouping(tname, pub_month) + 1] AS grain, tname, pub_month,
       count(*) AS video_count, count(DISTINCT owner_name) AS creator_count, sum(v.view_count)::BIGINT AS view_count,
       sum(like_count)::BIGINT AS like_count, avg(v.view_count) AS avg_view_count
FROM {{dated_videos}} v
GROUP BY CUBE (tname, pub_month) HAVING count(*) > 0
