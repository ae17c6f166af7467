-- Folding case and accents stands in for the Unicode collation; they differ only on letters such as ß and æ.
WITH names AS (
    SELECT coalesce(v.tname, c.tname) AS name, c.tid AS own_tid, coalesce(video_count, 0) AS video_count,
           (SELECT min(tid) FROM video_categories l
            WHERE lower(strip_accents(l.tname)) = lower(strip_accents(v.tname))) AS like_tid
    FROM {{category_counts}} v FULL JOIN video_categories c ON v.tname = c.tname
)
SELECT name AS tname,
       CASE WHEN own_tid IS NOT NULL THEN CASE WHEN video_count > 0 THEN 'listed' ELSE 'unused' END
            WHEN name IS NULL THEN 'missing' WHEN like_tid IS NULL THEN 'unknown' ELSE 'variant' END AS status,
       coalesce(own_tid, like_tid) AS tid, video_count
FROM names
