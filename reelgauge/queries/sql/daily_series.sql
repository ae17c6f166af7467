SELECT *, row_number() OVER (ORDER BY pubdate_day NULLS LAST)::INT AS place FROM {{daily_stats}}
