SELECT scope, tname, metric, count(*) AS pair_count,
       CASE WHEN count(DISTINCT view_count) > 1 THEN regr_slope(log_metric, log_views) END AS slope,
       CASE WHEN count(DISTINCT view_count) > 1 THEN regr_intercept(log_metric, log_views) END AS intercept,
       CASE WHEN count(DISTINCT view_count) > 1 AND count(DISTINCT metric_count) > 1
            THEN corr(log_metric, log_views) END AS correlation
FROM {{scoped_pairs}} GROUP BY scope, tname, metric
