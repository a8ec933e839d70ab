-- Every row of the topic with its record's fields and its queue, which is null if it is dropped.
SELECT message_id, published_at,
    CASE
        WHEN (note ->> '$.record.status') IS DISTINCT FROM 'completed' THEN NULL
        WHEN (note ->> '$.event') = 'Delete' THEN 'delete'
        WHEN (note ->> '$.event') IS NOT NULL
            AND regexp_matches(note ->> '$.record.execution', '^exec/(PublishGranule|UpdateMetadata)') THEN 'ingest'
    END AS kind,
    note ->> '$.record.collectionId' AS raw_collection_id, replace(raw_collection_id, '.', '_') AS collection_id,
    note ->> '$.record.beginningDateTime' AS beginning, note ->> '$.record.endingDateTime' AS ending
FROM (SELECT *, TRY_CAST(payload AS JSON) AS note FROM topic_messages)
