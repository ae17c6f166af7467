SELECT owner_name, sum(view_count)::BIGINT AS total_views, count(*) AS video_count
FROM weekly_videos GROUP BY owner_name
