-- The points of a table day_values(name, pubdate_day, y), numbered per name as x, with that name's least-squares
-- quadratic. The normal equations are solved around the middle index, where the odd sums vanish.
WITH series AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY pubdate_day) - 1 AS x,
           count(*) OVER (PARTITION BY name) AS n, max(pubdate_day) OVER (PARTITION BY name) AS last_day
    FROM day_values WHERE pubdate_day IS NOT NULL AND y IS NOT NULL
), sums AS (
    SELECT *, sum(u * u) OVER own AS uu, sum(u ** 4) OVER own AS uuuu, sum(y::DOUBLE) OVER own AS sy,
           sum(u * y) OVER own AS uy, sum(u * u * y) OVER own AS uuy
    FROM (SELECT *, (n - 1) / 2 AS middle, x - middle AS u FROM series)
    WINDOW own AS (PARTITION BY name)
)
SELECT name, pubdate_day, y, x, n, last_day, middle, uu, uuuu,
       CASE WHEN n = 1 THEN 0 ELSE uy / uu END AS slope,
       CASE WHEN n < 3 THEN slope / 2 ELSE (n * uuy - uu * sy) / (n * uuuu - uu * uu) END AS b2,
       slope - 2 * middle * b2 AS b1,
       (sy - b2 * uu) / n - slope * middle + b2 * middle * middle AS b0,
       b0 + b1 * x + b2 * x * x AS fitted
FROM sums
