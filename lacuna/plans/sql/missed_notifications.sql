SELECT collection_id, granule_id, if(last_kind IS NULL, 'never_seen', 'deleted') AS finding
FROM (SELECT DISTINCT collection_id, granule_id FROM {{page_entries}} WHERE granule_id IS NOT NULL)
    JOIN collections USING (collection_id)
    LEFT JOIN (
        SELECT collection_id, granule_id, arg_max(kind, (received_at, event_id)) AS last_kind
        FROM granule_events GROUP BY ALL
    ) USING (collection_id, granule_id)
WHERE last_kind IS NULL OR last_kind = 'delete'
