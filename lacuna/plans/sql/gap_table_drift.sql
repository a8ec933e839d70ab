WITH true_gaps AS (WITH kept AS {{extents}}, removed AS {{live_covers}} FROM {{kept_minus_removed}}),
stale AS (WITH kept AS (FROM gaps), removed AS (FROM true_gaps) FROM {{kept_minus_removed}}),
missing AS (WITH kept AS (FROM true_gaps), removed AS (FROM gaps) FROM {{kept_minus_removed}})
SELECT collection_id, 'stale' AS drift, start_ts, end_ts FROM stale
UNION ALL
SELECT collection_id, 'missing', start_ts, end_ts FROM missing
