SELECT *, CASE
    WHEN collection_id IS NULL THEN 'undecodable'
    WHEN collection_id NOT IN (SELECT collection_id FROM collections) THEN 'unregistered'
    WHEN start_ts IS NULL OR end_ts IS NULL THEN 'bad_time'
    WHEN start_ts > cover_end THEN 'reversed'
    WHEN bool_or(coalesce(start_ts > cover_end, true)) OVER (PARTITION BY batch_id, kind, collection_id) THEN 'sibling'
END AS cause
FROM {{decode_queue_messages}}
