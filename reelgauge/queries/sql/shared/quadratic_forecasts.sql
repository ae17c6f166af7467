-- Three days ahead for every name of a table day_values(name, pubdate_day, y).
SELECT name, n, last_day + step AS forecast_date,
       b0 + b1 * (x + step) + b2 * (x + step) ** 2 AS predicted_views,
       printf('%.1f万', round(predicted_views / 1000)::BIGINT / 10) AS predicted_label
FROM (SELECT *, unnest([1, 2, 3]) AS step FROM {{quadratic_fits}} WHERE x = n - 1)
