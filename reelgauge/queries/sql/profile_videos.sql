WITH sizes AS (
    SELECT * REPLACE (
        length(bvid) AS bvid, length(title) AS title, length(tname) AS tname, length(owner_name) AS owner_name,
        length(description) AS description, length(dynamic) AS dynamic, length(pic_url) AS pic_url,
        length(short_link) AS short_link, length(rcmd_reason) AS rcmd_reason,
        floor(epoch(insert_time))::BIGINT AS insert_time)
    FROM weekly_videos
), size_figures AS (
    SELECT {row_count: count(*), null_count: count(*) - count(COLUMNS(*)),
            zero_count: count(CASE WHEN COLUMNS(*) = 0 THEN 1 END),
            negative_count: count(CASE WHEN COLUMNS(*) < 0 THEN 1 END),
            min_size: min(COLUMNS(*))::BIGINT, max_size: max(COLUMNS(*))::BIGINT} AS "\0"
    FROM sizes
), distinct_counts AS (
    SELECT count(DISTINCT COLUMNS(*)) AS "\0" FROM weekly_videos
)
SELECT column_name, figures.row_count, figures.null_count, distinct_count, figures.zero_count, figures.negative_count,
       figures.min_size, figures.max_size
FROM (UNPIVOT size_figures ON COLUMNS(*) INTO NAME column_name VALUE figures)
JOIN (UNPIVOT distinct_counts ON COLUMNS(*) INTO NAME column_name VALUE distinct_count) USING (column_name)
