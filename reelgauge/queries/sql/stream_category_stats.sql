SELECT tname, count(*) AS video_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
       avg(view_count) AS avg_view_count
FROM {{latest_offers}} GROUP BY tname
