SELECT tz, timezone(tz, published_at)::DATE AS pubdate_day, sum(view_count)::BIGINT AS view_count,
       sum(like_count)::BIGINT AS like_count, count(*) AS video_count
FROM (SELECT published_at, view_count, like_count, unnest(['UTC', 'Asia/Shanghai', 'America/New_York']) AS tz
      FROM {{dated_videos}})
GROUP BY ALL
