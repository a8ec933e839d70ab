SELECT DISTINCT message_id, kind, published_at, raw_collection_id FROM {{topic_deliveries}} WHERE kind IS NOT NULL
