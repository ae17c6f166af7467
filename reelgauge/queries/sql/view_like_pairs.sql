SELECT view_count, like_count, tname FROM weekly_videos WHERE view_count > 0 AND like_count > 0
