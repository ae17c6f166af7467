WITH marked AS (
    SELECT *, nullif(regexp_extract(line_text, '^CREATE TABLE `(.+)` \($', 1), '') AS opens,
           count(*) FILTER (opens IS NOT NULL OR line_text LIKE ')%')
               OVER (PARTITION BY dump_id ORDER BY line_no) AS part,
           regexp_extract(line_text, '^  `([^`]+)` ([^ ,]+)', ['name', 'type']) AS declared
    FROM dump_lines
), declarations AS (
    SELECT dump_id, max(opens) AS table_name, count(*) FILTER (declared.name <> '') AS column_count,
           string_agg(declared.name || ' ' || declared.type, ',' ORDER BY line_no)
               FILTER (declared.name <> '') AS layout
    FROM marked GROUP BY dump_id, part
)
SELECT table_name, layout, max(column_count)::INT AS column_count, count(DISTINCT dump_id) AS dump_count,
       min(dump_id) AS first_dump_id, max(dump_id) AS last_dump_id
FROM declarations WHERE table_name IS NOT NULL AND layout IS NOT NULL
GROUP BY table_name, layout
