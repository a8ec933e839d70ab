SELECT gap_id, g.collection_id,
    count(*) FILTER (kind = 'ingest' AND OVERLAP(c, g)) AS ingest_overlaps,
    count(*) FILTER (kind = 'delete' AND OVERLAP(c, g)) AS delete_overlaps,
    count(*) FILTER (kind = 'delete' AND (c.end_ts = g.start_ts OR c.start_ts = g.end_ts)) AS delete_touches
FROM gaps g
    JOIN {{event_covers}} c ON c.collection_id = g.collection_id AND c.start_ts <= g.end_ts AND g.start_ts <= c.end_ts
GROUP BY gap_id, g.collection_id
HAVING ingest_overlaps + delete_overlaps + delete_touches > 0
