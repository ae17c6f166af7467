SELECT owner_name, count(*) AS video_estimate, sum(count(*)) OVER ()::BIGINT AS total_videos
FROM weekly_videos WHERE owner_name IS NOT NULL GROUP BY owner_name
QUALIFY 200 * video_estimate >= total_videos
