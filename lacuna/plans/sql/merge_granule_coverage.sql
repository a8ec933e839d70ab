WITH spans AS (SELECT collection_id AS k, start_ts, end_ts FROM {{event_covers}} WHERE kind = 'ingest')
SELECT k AS collection_id, start_ts, end_ts, members AS event_count FROM {{merged_spans}}
