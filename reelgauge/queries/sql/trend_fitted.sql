SELECT pubdate_day, y AS view_count, fitted AS fitted_views FROM {{view_trend}}
