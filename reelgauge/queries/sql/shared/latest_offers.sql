-- The latest offer of every video, valid or not.
SELECT * FROM {{readings}}
WHERE offer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY aid ORDER BY insert_time DESC NULLS LAST, offer_id DESC) = 1
