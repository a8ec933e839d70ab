-- The maximal gaps when the caller's changes act on its initial gaps by rising turn.
WITH bounded AS (
    SELECT collection_id, start_ts, end_ts FROM initial UNION ALL SELECT collection_id, start_ts, end_ts FROM changes
),
spans AS (
    SELECT collection_id AS k, start_ts, end_ts
    FROM {{stretches_between_bounds}} s
    WHERE coalesce(
        (SELECT arg_max(kind, turn) = 'delete' FROM changes c WHERE OVERLAP(c, s)),
        EXISTS (FROM initial i WHERE OVERLAP(i, s))
    )
)
SELECT k AS collection_id, start_ts, end_ts FROM {{merged_spans}}
