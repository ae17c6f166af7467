WITH posts AS (
    SELECT *, string_split(dynamic, '#') AS parts FROM weekly_videos
), tagged AS (
    SELECT DISTINCT aid, tname, owner_name, view_count, tag
    FROM (SELECT *, unnest([trim(parts[place], ' ') FOR place IN range(2, len(parts), 2)]) AS tag FROM posts)
    WHERE tag <> ''
), leaders AS (
    SELECT tag, tname AS top_tname, count(*) AS top_count FROM tagged GROUP BY tag, tname
    QUALIFY row_number() OVER (PARTITION BY tag ORDER BY top_count DESC, tname NULLS LAST) = 1
)
SELECT tag, count(*) AS video_count, count(DISTINCT owner_name) AS creator_count,
       sum(view_count)::BIGINT AS total_views, avg(view_count) AS avg_view_count, top_tname, top_count
FROM tagged JOIN leaders USING (tag) GROUP BY ALL
