WITH videos AS {{binned_videos}}, bins AS (
    SELECT DISTINCT unnest(range(20))::INT AS bin, CASE WHEN shortest = longest THEN 0.5 ELSE 0 END AS margin,
           shortest / 60 - margin AS low, (longest / 60 + margin - low) / 20 AS width
    FROM (SELECT DISTINCT shortest, longest FROM videos)
)
SELECT bin, low + bin * width AS bin_start, low + (bin + 1) * width AS bin_end, count(aid) AS video_count
FROM bins LEFT JOIN videos USING (bin) GROUP BY ALL
