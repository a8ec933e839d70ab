-- The ingests that no later event of the same granule supersedes.
SELECT DISTINCT * FROM granule_events e
WHERE kind = 'ingest' AND NOT EXISTS (
    FROM granule_events later
    WHERE later.collection_id = e.collection_id AND later.granule_id = e.granule_id
        AND (later.received_at, later.event_id) > (e.received_at, e.event_id)
)
