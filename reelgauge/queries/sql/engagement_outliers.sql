WITH fits AS (
    SELECT *, count(*) OVER own AS n,
           regr_intercept(log_metric, log_views) OVER own
               + regr_slope(log_metric, log_views) OVER own * log_views AS fitted
    FROM {{view_interaction_pairs}}
    WINDOW own AS (PARTITION BY tname, metric)
    QUALIFY n >= 30 AND min(view_count) OVER own < max(view_count) OVER own
)
SELECT aid, metric, tname, view_count, metric_count, 10 ** fitted AS expected_count, (log_metric - fitted) / spread AS z
FROM (SELECT *, sqrt(sum((log_metric - fitted) ** 2) OVER (PARTITION BY tname, metric) / (n - 2)) AS spread FROM fits)
WHERE spread >= 1e-6 AND abs(z) > 3
