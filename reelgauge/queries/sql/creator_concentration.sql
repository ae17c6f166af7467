WITH totals AS (
    SELECT CASE grouping(tname) WHEN 1 THEN 'all' ELSE 'category' END AS scope, tname, owner_name,
           sum(view_count) AS total
    FROM weekly_videos WHERE view_count > 0 AND owner_name IS NOT NULL
    GROUP BY GROUPING SETS ((owner_name), (tname, owner_name))
), ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(total) OVER best_first AS so_far,
           count(*) OVER whole AS n, sum(total) OVER whole AS views
    FROM totals
    WINDOW whole AS (PARTITION BY scope, tname),
           best_first AS (PARTITION BY scope, tname ORDER BY total DESC, owner_name)
)
SELECT scope, tname, n AS creator_count, views::BIGINT AS total_views,
       100 * sum(total) FILTER (place <= 10) / views AS top_ten_share_pct,
       min(place) FILTER (2 * so_far >= views) AS creators_for_half,
       sum(total * (n + 1 - 2 * place)) / (n * views) AS gini
FROM ranked GROUP BY scope, tname, n, views
