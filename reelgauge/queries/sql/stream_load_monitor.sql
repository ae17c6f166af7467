SELECT make_timestamptz(epoch_us(date_trunc('hour', make_timestamp(epoch_us(received_at))))) AS hour_start,
       sum(copies)::BIGINT AS row_count,
       count(*) AS offer_count, count(*) FILTER (NOT is_valid) AS invalid_count,
       count(*) FILTER (received_at > insert_time + INTERVAL 1 HOUR) AS late_count,
       count(*) FILTER (insert_time IS NULL) AS undated_count
FROM {{offers}} JOIN (SELECT offer_id, count(*) AS copies FROM incoming_videos GROUP BY offer_id) USING (offer_id)
GROUP BY hour_start
