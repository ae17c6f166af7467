SELECT tname, bin, count(*) AS video_count, 100 * count(*) / sum(count(*)) OVER (PARTITION BY tname) AS share_pct,
       avg(view_count) AS avg_view_count
FROM {{binned_videos}} GROUP BY tname, bin
