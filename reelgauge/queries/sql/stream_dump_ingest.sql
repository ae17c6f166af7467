SELECT * EXCLUDE (error, is_valid) FROM {{checked_video_tuples}} WHERE is_valid
