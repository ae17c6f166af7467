SELECT aid, view_count, printf('%.1f万', round(view_count / 1000)::BIGINT / 10) AS view_label FROM weekly_videos
