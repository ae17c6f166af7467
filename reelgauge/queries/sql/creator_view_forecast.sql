WITH day_values AS (SELECT owner_name AS name, pubdate_day, sum(view_count) AS y FROM {{dated_videos}} GROUP BY ALL)
SELECT name AS owner_name, n, last_day, avg(y) AS mean_views, any_value(b0 + b1 * n + b2 * n * n) AS predicted_views
FROM {{quadratic_fits}} GROUP BY name, n, last_day
