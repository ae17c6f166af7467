-- Stored rows and offers together, with their UTC day of publication. A stored row is valid and has no offer_id.
SELECT *,
       CASE WHEN pubdate BETWEEN -62135596800 AND 253402300799
            THEN DATE '1970-01-01' + floor(pubdate / 86400)::INT END AS pubdate_day
FROM (SELECT *, true AS is_valid FROM weekly_videos
      UNION ALL BY NAME
      SELECT * EXCLUDE (received_at) FROM {{offers}})
WHERE aid IS NOT NULL
