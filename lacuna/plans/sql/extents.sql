SELECT collection_id, temporal_extent_start AS start_ts,
    coalesce(temporal_extent_end, TIMESTAMP '9999-12-31 23:59:59.999999') AS end_ts
FROM collections
