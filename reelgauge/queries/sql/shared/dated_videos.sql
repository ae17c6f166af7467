-- The stored videos with their instant, UTC day and month of publication; all null outside the years 1 to 9999.
SELECT *,
       CASE WHEN pubdate BETWEEN -62135596800 AND 253402300799 THEN pubdate END AS seconds,
       make_timestamptz(seconds * 1000000) AS published_at,
       DATE '1970-01-01' + floor(seconds / 86400)::INT AS pubdate_day,
       date_trunc('month', pubdate_day)::DATE AS pub_month
FROM weekly_videos
