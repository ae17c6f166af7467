WITH latest AS (
    SELECT * FROM {{readings}}
    QUALIFY row_number() OVER (PARTITION BY aid ORDER BY insert_time DESC NULLS LAST, offer_id DESC NULLS LAST) = 1
), day_values AS (
    SELECT 'all' AS name, pubdate_day, sum(view_count) AS y FROM latest GROUP BY pubdate_day
)
SELECT forecast_date, predicted_views, n FROM {{quadratic_forecasts}}
