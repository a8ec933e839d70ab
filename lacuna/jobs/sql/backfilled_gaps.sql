-- The gaps of the collections that the caller's outcomes register or backfill.
WITH kept AS (
    SELECT collection_id, extent_start AS start_ts, extent_end AS end_ts FROM outcomes WHERE outcome = 'init'
    UNION ALL
    SELECT collection_id, start_ts, end_ts
    FROM gaps WHERE collection_id IN (SELECT collection_id FROM outcomes WHERE outcome = 'backfill')
),
removed AS {{page_covers}}
FROM {{kept_minus_removed}}
