SELECT aid, tname, view_count,
       rank() OVER (ORDER BY view_count DESC) AS overall_rank,
       100 * cume_dist() OVER (ORDER BY view_count) AS overall_pct,
       rank() OVER (PARTITION BY tname ORDER BY view_count DESC) AS category_rank,
       100 * cume_dist() OVER (PARTITION BY tname ORDER BY view_count) AS category_pct
FROM weekly_videos WHERE view_count IS NOT NULL
