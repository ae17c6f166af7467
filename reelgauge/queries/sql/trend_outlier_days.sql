SELECT pubdate_day, y AS view_count, fitted AS fitted_views,
       abs(y - fitted) > 1 AND abs(y - fitted) > 3 * sqrt(avg((y - fitted) ** 2) OVER ()) AS is_outlier,
       top_aid, top_views
FROM {{view_trend}}
JOIN (SELECT pubdate_day, first(aid ORDER BY view_count DESC NULLS LAST, aid) AS top_aid, max(view_count) AS top_views
      FROM {{dated_videos}} GROUP BY pubdate_day) USING (pubdate_day)
