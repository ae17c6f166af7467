-- The days of the overall view series with its quadratic.
WITH day_values AS (SELECT 'all' AS name, pubdate_day, view_count AS y FROM {{daily_stats}})
SELECT * FROM {{quadratic_fits}}
