WITH gains AS (
    SELECT period_start, aid,
           last(view_count ORDER BY insert_time, offer_id)
               - first(view_count ORDER BY insert_time, offer_id) AS views_gained
    FROM (SELECT *, make_timestamp(epoch_us(insert_time))::DATE - unnest(range(7))::INT AS period_start
          FROM incoming_videos)
    WHERE aid IS NOT NULL AND insert_time IS NOT NULL AND view_count >= 0
    GROUP BY period_start, aid
)
SELECT period_start, row_number() OVER (PARTITION BY period_start ORDER BY views_gained DESC, aid)::INT AS place, aid,
       views_gained
FROM gains WHERE views_gained > 0
QUALIFY place <= 10
