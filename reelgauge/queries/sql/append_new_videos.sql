SELECT * EXCLUDE (is_valid, pubdate_day) FROM {{readings}}
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY aid ORDER BY offer_id NULLS FIRST) = 1
