WITH sliced AS (
    SELECT collection_id, start_ts AS extent_start,
        if(year(end_ts) = 9999, TIMESTAMP '2025-07-01', end_ts) AS extent_end, 8 AS slice_count
    FROM {{extents}}
    WHERE extent_start < extent_end
),
slices AS {{equal_slices}},
hits AS (
    SELECT s.collection_id, slice_no, event_id, slice_no = min(slice_no) OVER (PARTITION BY event_id) AS is_first
    FROM slices s JOIN (SELECT DISTINCT * FROM granule_events) e
        ON e.collection_id = s.collection_id AND e.start_ts <= s.slice_end AND e.end_ts >= s.slice_start
    WHERE kind = 'ingest' AND e.start_ts <= e.end_ts
)
SELECT collection_id, slice_no, count(event_id) AS fetched, count(*) FILTER (is_first) AS first_fetched
FROM slices LEFT JOIN hits USING (collection_id, slice_no)
GROUP BY ALL
