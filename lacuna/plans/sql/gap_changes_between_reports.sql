WITH initial AS {{extents}},
log AS (SELECT *, (received_at, event_id) AS turn FROM {{event_covers}} SEMI JOIN collections USING (collection_id)),
earlier AS (WITH changes AS (FROM log WHERE received_at < TIMESTAMP '2025-06-09') FROM {{initial_after_changes}}),
later AS (WITH changes AS (FROM log WHERE received_at < TIMESTAMP '2025-06-16') FROM {{initial_after_changes}}),
opened AS (WITH kept AS (FROM later), removed AS (FROM earlier) FROM {{kept_minus_removed}}),
closed AS (WITH kept AS (FROM earlier), removed AS (FROM later) FROM {{kept_minus_removed}})
SELECT collection_id, 'opened' AS direction, start_ts, end_ts FROM opened
UNION ALL
SELECT collection_id, 'closed', start_ts, end_ts FROM closed
