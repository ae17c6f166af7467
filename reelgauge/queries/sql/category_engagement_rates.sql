SELECT tname, metric, count(*) AS video_count, sum(view_count)::BIGINT AS total_views,
       sum(metric_count)::BIGINT AS total_count, total_count / total_views AS rate,
       median(metric_count / view_count) AS median_rate
FROM (SELECT tname, view_count, unnest(['danmaku', 'reply', 'favorite', 'coin', 'share', 'like']) AS metric,
             unnest([danmaku_count, reply_count, favorite_count, coin_count, share_count, like_count]) AS metric_count
      FROM weekly_videos)
WHERE view_count > 0 AND metric_count >= 0
GROUP BY tname, metric
