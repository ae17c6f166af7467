SELECT count(*) AS video_count FROM weekly_videos
