WITH lengths AS (SELECT tname AS name, duration / 60 AS minutes FROM weekly_videos WHERE duration IS NOT NULL)
SELECT name AS tname, point, duration_min, bandwidth, density FROM {{length_densities}}
