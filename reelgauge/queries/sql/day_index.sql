SELECT *, row_number() OVER (ORDER BY pubdate_day)::INT - 1 AS x
FROM {{daily_stats}} WHERE pubdate_day IS NOT NULL AND view_count IS NOT NULL
