WITH known AS {{day_index}}, day_values AS (
    SELECT origin.x AS name, earlier.pubdate_day, earlier.view_count AS y
    FROM known origin JOIN known earlier ON earlier.x < origin.x WHERE origin.x >= 3
), origins AS (
    SELECT *, regr_intercept(y, x) OVER own AS a0, regr_slope(y, x) OVER own AS a1 FROM {{quadratic_fits}}
    WINDOW own AS (PARTITION BY name) QUALIFY x = n - 1
), errors AS (
    SELECT unnest(['quadratic', 'linear', 'last']) AS model, (target.x - origins.x)::INT AS step,
           unnest([b0 + b1 * target.x + b2 * target.x * target.x, a0 + a1 * target.x, y]) - target.view_count AS error
    FROM origins JOIN known target ON target.x - origins.x BETWEEN 1 AND 3
)
SELECT model, step, count(*) AS forecast_count, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
       avg(error) AS bias
FROM errors GROUP BY model, step
