SELECT *, CASE WHEN offer_id IS NULL THEN 'kept'
               WHEN aid IN (SELECT aid FROM weekly_videos) THEN 'updated'
               ELSE 'inserted' END AS outcome
FROM {{stream_upsert_videos}}
