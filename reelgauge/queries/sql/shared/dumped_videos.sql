-- The first valid tuple of every video, in dump order.
SELECT * EXCLUDE (dump_id, line_no, tuple_no) FROM {{stream_dump_ingest}}
QUALIFY row_number() OVER (PARTITION BY aid ORDER BY dump_id, line_no, tuple_no) = 1
