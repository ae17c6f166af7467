SELECT * EXCLUDE (is_valid, pubdate_day) FROM {{merged_videos}}
