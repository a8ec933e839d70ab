WITH closed AS (
    SELECT short_name, version_id, extent_start,
        if(extent_end = TIMESTAMP '9999-12-31 23:59:59.999999', TIMESTAMP '2025-07-01', extent_end) AS extent_end,
        round_even(greatest(1, least(8, coalesce(granule_hits, 0) / 20000)), 0)::INT AS slice_count
    FROM {{catalog_extents}} JOIN catalog_collections USING (short_name, version_id)
    WHERE status = 'ok'
),
sliced AS (FROM closed WHERE extent_start < extent_end)
SELECT short_name, version_id, slice_no, slice_count, slice_start, slice_end FROM {{equal_slices}}
