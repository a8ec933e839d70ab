-- The stored gaps once the caller's reopened covers are gaps too.
WITH met AS (
    SELECT * FROM gaps g
    WHERE EXISTS (
        FROM reopened c WHERE c.collection_id = g.collection_id AND c.start_ts <= g.end_ts AND g.start_ts <= c.end_ts
    )
),
spans AS (
    SELECT collection_id AS k, start_ts, end_ts FROM met UNION ALL SELECT collection_id, start_ts, end_ts FROM reopened
)
SELECT k AS collection_id, start_ts, end_ts, true AS changed FROM {{merged_spans}}
UNION ALL
SELECT collection_id, start_ts, end_ts, false FROM gaps ANTI JOIN met USING (gap_id)
