SELECT * FROM (
    SELECT offer_id, unnest([
        CASE WHEN aid IS NULL THEN 'null:aid' WHEN rivals > 1 THEN 'duplicate:aid' END,
        CASE WHEN length(bvid) > 20 THEN 'too_long:bvid' END,
        CASE WHEN length(title) > 255 THEN 'too_long:title' END,
        CASE WHEN length(tname) > 50 THEN 'too_long:tname' END,
        CASE WHEN length(owner_name) > 100 THEN 'too_long:owner_name' END,
        CASE WHEN length(pic_url) > 255 THEN 'too_long:pic_url' END,
        CASE WHEN length(short_link) > 100 THEN 'too_long:short_link' END,
        CASE WHEN length(rcmd_reason) > 255 THEN 'too_long:rcmd_reason' END]) AS reason, aid
    FROM (SELECT *, count(*) OVER (PARTITION BY aid) AS rivals FROM {{offers}})
) WHERE reason IS NOT NULL
