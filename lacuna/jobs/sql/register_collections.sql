WITH entries AS (
    SELECT e.*, extent_start, extent_end, collection_id IN (SELECT collection_id FROM collections) AS registered,
        row_number() OVER (PARTITION BY collection_id ORDER BY received_at, request_id, entry_no) AS nth
    FROM {{registration_entries}} e LEFT JOIN {{catalog_extents}}
        ON short_name = regexp_extract(collection_id, '(?s)^(.*)___(.*)$', 1)
            AND version_id = replace(regexp_extract(collection_id, '(?s)^(.*)___(.*)$', 2), '_', '.')
)
SELECT request_id, entry_no, collection_id,
    CASE
        WHEN registered OR (nth > 1 AND entries.extent_start IS NOT NULL) THEN if(forced, 'backfill', 'skip')
        WHEN entries.extent_start IS NULL THEN 'failed'
        ELSE 'init'
    END AS outcome,
    if(outcome = 'init', entries.extent_start, NULL) AS extent_start,
    if(outcome = 'init', entries.extent_end, NULL) AS extent_end
FROM entries
UNION ALL BY NAME
SELECT request_id, 0 AS entry_no, 'rejected' AS outcome FROM {{registration_requests}} WHERE rejected
