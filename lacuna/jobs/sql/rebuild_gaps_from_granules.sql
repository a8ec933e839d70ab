WITH kept AS {{extents}}, removed AS (FROM {{event_covers}} WHERE kind = 'ingest')
SELECT * FROM {{kept_minus_removed}}
