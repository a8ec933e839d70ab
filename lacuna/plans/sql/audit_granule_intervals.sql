WITH ingests AS (SELECT DISTINCT * FROM granule_events WHERE kind = 'ingest'),
clashes AS (
    SELECT e.event_id, bool_or(earlier.start_ts = e.start_ts AND earlier.end_ts = e.end_ts) AS repeats,
        bool_or(earlier.end_ts > e.start_ts) AS is_overlapped
    FROM ingests e
        JOIN ingests earlier ON earlier.collection_id = e.collection_id AND e.start_ts BETWEEN earlier.start_ts
            AND earlier.end_ts
    WHERE (earlier.start_ts, earlier.end_ts, earlier.event_id) < (e.start_ts, e.end_ts, e.event_id)
    GROUP BY ALL
)
SELECT event_id, collection_id, CASE
    WHEN start_ts IS NULL OR end_ts IS NULL THEN 'null_bound'
    WHEN end_ts < start_ts THEN 'swapped'
    WHEN temporal_extent_start IS NULL THEN 'unregistered'
    WHEN start_ts < temporal_extent_start OR end_ts > temporal_extent_end THEN 'outside_extent'
    WHEN repeats THEN 'duplicate'
    WHEN is_overlapped THEN 'overlap'
END AS rule_name
FROM ingests LEFT JOIN collections USING (collection_id) LEFT JOIN clashes USING (event_id)
WHERE rule_name IS NOT NULL
