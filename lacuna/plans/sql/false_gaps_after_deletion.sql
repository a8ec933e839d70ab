WITH bounded AS {{event_covers}},
live AS {{live_covers}},
spans AS (
    SELECT collection_id AS k, start_ts, end_ts
    FROM {{stretches_between_bounds}} s
    WHERE (SELECT arg_max(kind, (received_at, event_id)) FROM bounded c WHERE OVERLAP(c, s)) = 'delete'
        AND EXISTS (FROM live WHERE OVERLAP(live, s))
)
SELECT k AS collection_id, start_ts, end_ts FROM {{merged_spans}}
