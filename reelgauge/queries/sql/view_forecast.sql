WITH day_values AS (SELECT 'all' AS name, pubdate_day, view_count AS y FROM {{daily_stats}})
SELECT forecast_date, predicted_views, predicted_label FROM {{quadratic_forecasts}}
