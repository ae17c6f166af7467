WITH lengths AS (SELECT 'all' AS name, duration / 60 AS minutes FROM weekly_videos WHERE duration IS NOT NULL)
SELECT point, duration_min, density, density * n * (high - low) / 20 AS scaled_count FROM {{length_densities}}
