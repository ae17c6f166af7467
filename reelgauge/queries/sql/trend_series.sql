SELECT pubdate_day AS day, unnest(['actual', 'fitted']) AS series, unnest([y, fitted]) AS value FROM {{view_trend}}
UNION ALL
SELECT forecast_date, 'forecast', predicted_views FROM {{view_forecast}}
