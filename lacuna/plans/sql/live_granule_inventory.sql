SELECT e.event_id, e.collection_id, e.granule_id, e.start_ts, e.end_ts,
    count(DISTINCT other.event_id) FILTER (other.kind = 'ingest') AS earlier_ingests,
    count(DISTINCT other.event_id) FILTER (other.kind = 'delete') AS earlier_deletes
FROM {{live_events}} e LEFT JOIN granule_events other
    ON other.collection_id = e.collection_id AND other.granule_id = e.granule_id AND other.event_id != e.event_id
GROUP BY ALL
