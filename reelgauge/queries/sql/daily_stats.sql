SELECT pubdate_day, sum(view_count)::BIGINT AS view_count, sum(like_count)::BIGINT AS like_count,
       count(*) AS video_count
FROM {{dated_videos}} GROUP BY pubdate_day
