WITH day_values AS (SELECT tname AS name, pubdate_day, sum(view_count) AS y FROM {{dated_videos}} GROUP BY ALL)
SELECT name AS tname, forecast_date, predicted_views, n FROM {{quadratic_forecasts}}
