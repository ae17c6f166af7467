-- Folding case and accents stands in for the Unicode collation; they differ only on letters such as ß and æ.
SELECT * FROM (
    SELECT tid, tname, NULL::BIGINT AS offer_id FROM video_categories
    UNION
    SELECT tid, tname, offer_id FROM incoming_categories WHERE tid IS NOT NULL AND length(tname) <= 50
)
QUALIFY offer_id IS NULL
     OR row_number() OVER (PARTITION BY tid ORDER BY offer_id NULLS FIRST) = 1
        AND row_number() OVER (PARTITION BY lower(strip_accents(tname)) ORDER BY offer_id NULLS FIRST) = 1
