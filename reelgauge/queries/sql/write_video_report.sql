SELECT table_name, row_count, control_total::DOUBLE AS control_total FROM (
    SELECT 'category_distribution', count(*), sum(video_count) FROM {{category_distribution}}
    UNION ALL SELECT 'category_avg_views', count(*), sum(avg_view_count) FROM {{category_avg_views}}
    UNION ALL SELECT 'view_interaction_pairs', count(*), sum(metric_count) FROM {{view_interaction_pairs}}
    UNION ALL SELECT 'duration_histogram', count(*), sum(video_count) FROM {{duration_histogram}}
    UNION ALL SELECT 'duration_kde', count(*), sum(density) FROM {{duration_kde}}
    UNION ALL SELECT 'daily_series', count(*), sum(view_count) FROM {{daily_series}}
    UNION ALL SELECT 'top_creators', count(*), sum(total_views) FROM {{top_creators}}
    UNION ALL SELECT 'trend_fit', count(*), sum(r2) FROM {{trend_fit}}
    UNION ALL SELECT 'trend_series', count(*), sum(value) FROM {{trend_series}}
    UNION ALL SELECT 'view_forecast', count(*), sum(predicted_views) FROM {{view_forecast}}
) totals(table_name, row_count, control_total)
WHERE EXISTS (FROM weekly_videos)
