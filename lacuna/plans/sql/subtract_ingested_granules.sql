WITH removed AS (FROM {{event_covers}} WHERE kind = 'ingest')
SELECT * FROM {{gaps_after_ingest}}
