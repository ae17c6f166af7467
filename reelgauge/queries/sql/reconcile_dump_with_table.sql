WITH cells AS (
    SELECT aid, side, generate_subscripts(names, 1) AS ordinal, unnest(names) AS name, unnest(cells)::VARCHAR AS cell
    FROM (SELECT aid, side, json_keys(video) AS names, json_extract(video, '$.*') AS cells
          FROM (SELECT aid, 'dump_only' AS side, to_json(d) AS video FROM {{dumped_videos}} d
                UNION ALL
                SELECT aid, 'table_only', to_json(v) FROM weekly_videos v))
), compared AS (
    SELECT aid, ordinal, name, count(*) AS sides, min(side) AS side,
           count(DISTINCT coalesce(cell, 'null')) > 1 AS differs
    FROM cells GROUP BY aid, ordinal, name
)
SELECT aid,
       CASE WHEN min(sides) = 1 THEN min(side) WHEN bool_or(differs) THEN 'changed' ELSE 'same' END AS status,
       string_agg(name, ',' ORDER BY ordinal) FILTER (differs) AS changed_columns
FROM compared GROUP BY aid
