-- The time in the caller's kept but not in its removed, as maximal intervals per collection.
WITH bounded AS (
    SELECT collection_id, start_ts, end_ts FROM kept UNION ALL SELECT collection_id, start_ts, end_ts FROM removed
),
spans AS (
    SELECT collection_id AS k, start_ts, end_ts
    FROM {{stretches_between_bounds}} s
    WHERE EXISTS (FROM kept x WHERE OVERLAP(x, s)) AND NOT EXISTS (FROM removed x WHERE OVERLAP(x, s))
)
SELECT k AS collection_id, start_ts, end_ts FROM {{merged_spans}}
