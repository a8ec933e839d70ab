WITH counted AS (
    SELECT collection_id,
        collection_id IN (
            SELECT short_name || '___' || replace(version_id, '.', '_')
            FROM catalog_collections WHERE len(JSON_LIST(body, '$.items')) = 0
        ) AS removed,
        (SELECT count(*) FROM gaps WHERE gaps.collection_id = c.collection_id) AS gap_count,
        (SELECT count(*) FROM reasons WHERE reasons.collection_id = c.collection_id) AS reasons_left
    FROM collections c
)
SELECT collection_id, removed, if(removed, gap_count, 0) AS gaps_deleted, if(removed, 0, gap_count) AS gaps_left,
    reasons_left
FROM counted
