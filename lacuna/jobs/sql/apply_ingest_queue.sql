WITH removed AS (FROM {{delivered_covers}} WHERE kind = 'ingest')
SELECT collection_id, start_ts, end_ts FROM {{gaps_after_ingest}}
