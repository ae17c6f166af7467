-- The latest of every video's stored row and valid offers.
SELECT * FROM {{readings}}
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY aid ORDER BY insert_time DESC NULLS LAST, offer_id DESC NULLS LAST) = 1
