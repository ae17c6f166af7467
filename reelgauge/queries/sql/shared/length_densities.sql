-- The kernel density at 200 points for every name of a table lengths(name, minutes), summed kernel by kernel.
WITH curves AS (
    SELECT name, count(*) AS n, min(minutes) AS low, max(minutes) AS high,
           stddev_samp(minutes) * count(*) ** (-0.2) AS bandwidth
    FROM lengths GROUP BY name HAVING low < high
), points AS (
    SELECT *, low + point * (high - low) / 199 AS duration_min
    FROM (SELECT *, unnest(range(200))::INT AS point FROM curves)
), summed AS (
    SELECT p.*, avg(exp(-(((duration_min - minutes) / bandwidth) ** 2) / 2) / bandwidth / sqrt(2 * pi())) AS density
    FROM points p JOIN lengths l ON p.name IS NOT DISTINCT FROM l.name
    GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN density < 1e-100 THEN 0 ELSE density END AS density) FROM summed
