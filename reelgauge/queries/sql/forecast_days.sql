SELECT last_day + step AS forecast_date, (x + step)::INT AS x
FROM (SELECT *, unnest([1, 2, 3]) AS step FROM {{view_trend}} WHERE x = n - 1)
