SELECT collection_id, count(DISTINCT event_id) FILTER (kind = 'ingest') AS ingests,
    count(DISTINCT event_id) FILTER (kind = 'delete') AS deletes, min(received_at) AS first_received,
    max(received_at) AS last_received,
    (
        SELECT min(c.collection_id) FROM collections c WHERE replace(c.collection_id, '.', '_') = e.collection_id
    ) AS registered_as
FROM granule_events e
WHERE collection_id NOT IN (SELECT collection_id FROM collections)
GROUP BY collection_id
