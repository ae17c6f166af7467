SELECT duration / 60 AS duration_min FROM weekly_videos
