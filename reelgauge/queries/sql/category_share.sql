SELECT *, 100 * video_count / sum(video_count) OVER () AS share_pct FROM {{category_counts}}
