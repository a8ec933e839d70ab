WITH kept AS (FROM gaps), removed AS {{page_covers}}, remaining AS {{kept_minus_removed}},
judged AS (
    SELECT collection_id,
        collection_id IN (SELECT collection_id FROM collections)
            AND coalesce(start_ts <= COVER_END(e.end_ts), false) AS sound
    FROM {{page_entries}} e
)
SELECT collection_id,
    (SELECT count(*) FROM judged x WHERE x.collection_id = c.collection_id) AS sent,
    (SELECT count(*) FROM judged x WHERE x.collection_id = c.collection_id AND sound) AS applied,
    (SELECT count(*) FROM judged x WHERE x.collection_id = c.collection_id AND NOT sound) AS dead_letters,
    (SELECT count(*) FROM remaining x WHERE x.collection_id = c.collection_id) AS gaps_after,
    (
        (SELECT coalesce(sum(LENGTH_US(x)), 0) FROM gaps x WHERE x.collection_id = c.collection_id)
        - (SELECT coalesce(sum(LENGTH_US(x)), 0) FROM remaining x WHERE x.collection_id = c.collection_id)
    )::BIGINT AS closed_us
FROM (SELECT DISTINCT collection_id FROM {{parsed_pages}}) c
