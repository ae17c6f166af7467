WITH ranked AS (
    SELECT *, (rank() OVER by_views + count(*) OVER by_views) / 2 AS x,
           (rank() OVER by_metric + count(*) OVER by_metric) / 2 AS y
    FROM {{scoped_pairs}}
    WINDOW by_views AS (PARTITION BY scope, tname, metric ORDER BY view_count),
           by_metric AS (PARTITION BY scope, tname, metric ORDER BY metric_count)
)
SELECT scope, tname, metric, count(*) AS pair_count,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS rho
FROM ranked GROUP BY scope, tname, metric
