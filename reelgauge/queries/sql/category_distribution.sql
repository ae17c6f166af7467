SELECT tname, video_count, share_pct, (tenths // 10) || '.' || (tenths % 10) || '%' AS share_label,
       row_number() OVER (ORDER BY video_count DESC, tname NULLS LAST)::INT AS place
FROM (SELECT *, (2000 * video_count + sum(video_count) OVER ()) // (2 * sum(video_count) OVER ()) AS tenths
      FROM {{category_share}})
