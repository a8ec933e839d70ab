SELECT collection_id, start_ts, least(end_ts, TIMESTAMP '2025-07-01') AS end_ts
FROM {{extents}}
WHERE start_ts < TIMESTAMP '2025-07-01'
