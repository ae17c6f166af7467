SELECT view_count, danmaku_count, tname FROM weekly_videos WHERE view_count > 0 AND danmaku_count > 0
