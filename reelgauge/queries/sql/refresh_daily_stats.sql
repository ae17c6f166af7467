SELECT new.*,
       new.view_count IS DISTINCT FROM old.view_count OR new.like_count IS DISTINCT FROM old.like_count
           OR new.video_count IS DISTINCT FROM old.video_count AS changed
FROM (SELECT pubdate_day, sum(view_count)::BIGINT AS view_count, sum(like_count)::BIGINT AS like_count,
             count(*) AS video_count
      FROM {{merged_videos}} GROUP BY pubdate_day) new
LEFT JOIN {{daily_stats}} old ON new.pubdate_day IS NOT DISTINCT FROM old.pubdate_day
