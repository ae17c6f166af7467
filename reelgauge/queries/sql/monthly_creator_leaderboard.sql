WITH ranked AS (
    SELECT pub_month,
           row_number() OVER (
               PARTITION BY pub_month ORDER BY sum(view_count) DESC NULLS LAST, owner_name NULLS LAST)::INT AS place,
           owner_name, sum(view_count)::BIGINT AS total_views, count(*) AS video_count
    FROM {{dated_videos}} WHERE pub_month IS NOT NULL GROUP BY pub_month, owner_name
)
SELECT this.*, earlier.place::BIGINT AS previous_place
FROM ranked this
LEFT JOIN ranked earlier
       ON earlier.pub_month + INTERVAL 1 MONTH = this.pub_month
           AND earlier.owner_name IS NOT DISTINCT FROM this.owner_name
WHERE this.place <= 10
