WITH removed AS {{page_covers}}, repaired AS {{gaps_after_ingest}}
SELECT collection_id,
    (SELECT count(*) FROM removed x WHERE x.collection_id = c.collection_id) AS usable_entries,
    (SELECT count(*) FROM gaps x WHERE x.collection_id = c.collection_id) AS gaps_before,
    (SELECT count(*) FROM repaired x WHERE x.collection_id = c.collection_id) AS gaps_after,
    (
        (SELECT coalesce(sum(LENGTH_US(x)), 0) FROM gaps x WHERE x.collection_id = c.collection_id)
        - (SELECT coalesce(sum(LENGTH_US(x)), 0) FROM repaired x WHERE x.collection_id = c.collection_id)
    )::BIGINT AS closed_us
FROM collections c
WHERE collection_id IN (SELECT collection_id FROM {{parsed_pages}})
