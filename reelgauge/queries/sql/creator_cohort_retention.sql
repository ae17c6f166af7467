WITH used AS (
    SELECT owner_name, pub_month, view_count, min(pub_month) OVER (PARTITION BY owner_name) AS cohort_month
    FROM {{dated_videos}} WHERE owner_name IS NOT NULL AND pub_month IS NOT NULL
), grid AS (
    SELECT * FROM (SELECT cohort_month, count(DISTINCT owner_name) AS cohort_size FROM used GROUP BY cohort_month)
    JOIN (SELECT DISTINCT pub_month FROM used) ON pub_month >= cohort_month
)
SELECT cohort_month, pub_month, date_diff('month', cohort_month, pub_month)::INT AS months_since, cohort_size,
       count(DISTINCT owner_name) AS active_creators, 100 * active_creators / cohort_size AS retention_pct,
       count(owner_name) AS video_count, sum(view_count)::BIGINT AS total_views
FROM grid LEFT JOIN used USING (cohort_month, pub_month)
GROUP BY cohort_month, pub_month, cohort_size
