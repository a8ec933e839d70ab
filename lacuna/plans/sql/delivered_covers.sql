SELECT batch_id, kind, collection_id, start_ts, cover_end AS end_ts
FROM {{judged_deliveries}}
WHERE cause IS NULL AND start_ts < cover_end
