SELECT aid, CASE WHEN view_count > 0 THEN log10(view_count) END AS log_views FROM weekly_videos
