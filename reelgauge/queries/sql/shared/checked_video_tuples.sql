-- The video tuples; is_valid says that one is well-formed and has an id and no text over its limit.
SELECT *,
       aid IS NOT NULL AND NOT coalesce(
           length(bvid) > 20 OR length(title) > 255 OR length(tname) > 50 OR length(owner_name) > 100
           OR length(pic_url) > 255 OR length(short_link) > 100 OR length(rcmd_reason) > 255, false) AS is_valid
FROM {{read_dump}}
