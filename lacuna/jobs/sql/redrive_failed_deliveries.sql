WITH initial AS (FROM gaps),
sound AS (
    SELECT collection_id, kind, cause, start_ts, cover_end AS end_ts, (batch_id, kind = 'delete') AS turn
    FROM {{judged_deliveries}}
    WHERE (cause IS NULL OR cause = 'sibling') AND start_ts < cover_end
),
earlier AS (WITH changes AS (FROM sound WHERE cause IS NULL) FROM {{initial_after_changes}}),
later AS (WITH changes AS (FROM sound) FROM {{initial_after_changes}}),
closed AS (WITH kept AS (FROM earlier), removed AS (FROM later) FROM {{kept_minus_removed}}),
opened AS (WITH kept AS (FROM later), removed AS (FROM earlier) FROM {{kept_minus_removed}})
SELECT collection_id, 'closed' AS direction, start_ts, end_ts FROM closed
UNION ALL
SELECT collection_id, 'opened', start_ts, end_ts FROM opened
