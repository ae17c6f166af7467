SELECT aid, metric, tname, view_count, metric_count, log10(view_count) AS log_views, log10(metric_count) AS log_metric
FROM (SELECT *, unnest(['like', 'reply', 'danmaku', 'share']) AS metric,
             unnest([like_count, reply_count, danmaku_count, share_count]) AS metric_count
      FROM weekly_videos)
WHERE view_count > 0 AND metric_count > 0
