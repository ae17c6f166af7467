-- The videos that have a length, with its bin among 20.
SELECT *, min(duration::BIGINT) OVER () AS shortest, max(duration::BIGINT) OVER () AS longest,
       CASE WHEN shortest = longest THEN 10
            ELSE least(20 * (duration - shortest) // (longest - shortest), 19) END::INT AS bin
FROM weekly_videos
WHERE duration IS NOT NULL
