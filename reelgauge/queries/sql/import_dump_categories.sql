-- Folding case and accents stands in for the Unicode collation; they differ only on letters such as ß and æ.
SELECT ints[1] AS tid, texts[2] AS tname
FROM {{dump_fields}}
WHERE table_name = 'video_categories' AND NOT is_cut AND len(fields) = 2 AND tid IS NOT NULL AND length(tname) <= 50
QUALIFY row_number() OVER (PARTITION BY tid ORDER BY dump_id, line_no, tuple_no) = 1
    AND row_number() OVER (PARTITION BY lower(strip_accents(tname)) ORDER BY dump_id, line_no, tuple_no) = 1
