SELECT batch_id, message_id, kind, collection_id, cause FROM {{judged_deliveries}} WHERE cause IS NOT NULL
