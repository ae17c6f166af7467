SELECT pubdate_day - (isodow(pubdate_day) - 1)::INT AS week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY view_count DESC, aid)::INT AS place,
       aid, title, owner_name, view_count,
       view_count / sum(view_count) OVER (PARTITION BY week_start) * 100 AS week_share_pct
FROM {{dated_videos}} WHERE view_count > 0 AND pubdate_day IS NOT NULL
QUALIFY place <= 10
