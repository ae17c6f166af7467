WITH days AS (
    SELECT owner_name, pubdate_day, count(*) AS videos,
           pubdate_day - row_number() OVER own::INT AS streak, pubdate_day - lag(pubdate_day) OVER own - 1 AS pause
    FROM {{dated_videos}} WHERE pubdate_day IS NOT NULL GROUP BY owner_name, pubdate_day
    WINDOW own AS (PARTITION BY owner_name ORDER BY pubdate_day)
)
SELECT owner_name, sum(videos)::BIGINT AS video_count, count(*)::INT AS active_days, min(pubdate_day) AS first_day,
       max(pubdate_day) AS last_day, max(streak_days)::INT AS longest_streak, max(pause)::INT AS longest_pause
FROM (SELECT *, count(*) OVER (PARTITION BY owner_name, streak) AS streak_days FROM days)
GROUP BY owner_name
