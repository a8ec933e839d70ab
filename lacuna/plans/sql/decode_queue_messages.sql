WITH records AS (
    SELECT batch_id, message_id, kind, TRY_CAST(TRY_CAST(body AS JSON) ->> '$.Message' AS JSON) AS message,
        message ->> '$.record.beginningDateTime' AS beginning, message ->> '$.record.endingDateTime' AS ending
    FROM (SELECT DISTINCT * FROM queue_messages)
)
SELECT batch_id, message_id, kind, replace(message ->> '$.record.collectionId', '.', '_') AS collection_id,
    message ->> '$.record.granuleId' AS granule_id, WALL_TIME(beginning) AS start_ts, WALL_TIME(ending) AS end_ts,
    COVER_END(end_ts) AS cover_end
FROM records
