WITH spans AS (
    SELECT collection_id AS k, start_ts, least(end_ts, TIMESTAMP '2025-07-01') + INTERVAL 7 DAY AS end_ts
    FROM {{unknown_gaps}}
    WHERE start_ts < TIMESTAMP '2025-07-01'
)
SELECT k AS collection_id, start_ts AS window_start, end_ts - INTERVAL 7 DAY AS window_end, members AS gap_count
FROM {{merged_spans}}
