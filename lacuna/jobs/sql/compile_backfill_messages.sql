SELECT page_id, entry_no, coalesce(granule_id, '') AS message_id,
    short_name || '___' || version_id AS raw_collection_id,
    coalesce(time_start, '') AS beginning, coalesce(time_end, '') AS ending,
    to_json({
        'Message': to_json(
            {'record': {'beginningDateTime': beginning, 'endingDateTime': ending, 'collectionId': raw_collection_id}}
        )::VARCHAR || ''
    })::VARCHAR AS body
FROM {{page_entries}}
