-- Folding case and accents stands in for the Unicode collation; they differ only on letters such as ß and æ.
WITH offers AS (
    SELECT *, count(*) OVER (PARTITION BY tid) AS same_id,
           count(*) OVER (PARTITION BY lower(strip_accents(tname))) AS same_name
    FROM (SELECT DISTINCT * FROM incoming_categories)
)
SELECT * FROM (
    SELECT offer_id, unnest([
        CASE WHEN tid IS NULL THEN 'null:tid' WHEN same_id > 1 THEN 'duplicate:tid' END,
        CASE WHEN tname IS NULL THEN 'null:tname' WHEN same_name > 1 THEN 'duplicate:tname' END,
        CASE WHEN length(tname) > 50 THEN 'too_long:tname' END]) AS reason, tid, tname
    FROM offers
) WHERE reason IS NOT NULL
