SELECT batch_id, kind,
    (SELECT count(*) FROM queue_messages q WHERE q.batch_id = d.batch_id AND q.kind = d.kind) AS record_count,
    count(*) AS message_count, count(DISTINCT collection_id) AS collection_count, count(cause) AS failed_messages,
    count(DISTINCT collection_id) FILTER (cause IS NOT NULL) AS failed_collections
FROM {{judged_deliveries}} d
GROUP BY batch_id, kind
