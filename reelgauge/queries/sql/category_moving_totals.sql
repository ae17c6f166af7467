WITH days AS (
    SELECT tname, pubdate_day, count(*) AS videos, sum(view_count) AS views
    FROM {{dated_videos}} WHERE pubdate_day IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT tname, min(pubdate_day) + unnest(range(max(pubdate_day) - min(pubdate_day) + 1))::INT AS pubdate_day
    FROM days GROUP BY tname
), filled AS (
    SELECT c.*, coalesce(videos, 0) AS video_count, coalesce(views, 0)::BIGINT AS view_count
    FROM calendar c LEFT JOIN days d ON c.tname IS NOT DISTINCT FROM d.tname AND c.pubdate_day = d.pubdate_day
)
SELECT *, avg(view_count) OVER (own ROWS 6 PRECEDING) AS views_7d_avg, sum(view_count) OVER own::BIGINT AS running_views
FROM filled
WINDOW own AS (PARTITION BY tname ORDER BY pubdate_day)
