WITH ranges AS (
    SELECT short_name, version_id, JSON_LIST(body, '$.items') AS items,
        items[1] ->> '$.umm.TemporalExtents[0].RangeDateTimes[0].BeginningDateTime' AS beginning,
        coalesce(
            items[1] ->> '$.umm.TemporalExtents[0].RangeDateTimes[0].EndingDateTime', '9999-12-31 23:59:59.999999'
        ) AS ending
    FROM catalog_collections
),
rated AS (
    SELECT *, WALL_TIME(beginning) AS start_ts, WALL_TIME(ending) AS end_ts, CASE
        WHEN items IS NULL THEN 'bad_body'
        WHEN len(items) = 0 THEN 'not_found'
        WHEN beginning IS NULL THEN 'no_range'
        WHEN start_ts IS NULL OR end_ts IS NULL THEN 'bad_time'
        WHEN start_ts >= end_ts THEN 'bad_extent'
        ELSE 'ok'
    END AS status
    FROM ranges
)
SELECT short_name, version_id, status, if(status = 'ok', start_ts, NULL) AS extent_start,
    if(status = 'ok', end_ts, NULL) AS extent_end
FROM rated
