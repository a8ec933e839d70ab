WITH requests AS (
    SELECT request_id, JSON_LIST(body, '$.reasons') AS entries FROM post_requests WHERE endpoint = 'reasons'
),
fields AS (
    SELECT request_id, entry_no,
        (entry ->> 'shortname') || '___' || replace(entry ->> 'version', '.', '_') AS collection_id,
        entry ->> 'start_ts' AS beginning, entry ->> 'end_ts' AS ending, entry ->> 'reason' AS reason
    FROM (SELECT request_id, unnest(entries) AS entry, generate_subscripts(entries, 1)::INT AS entry_no FROM requests)
),
typed AS (SELECT *, UTC_TIME(beginning) AS start_ts, UTC_TIME(ending) AS end_ts FROM fields)
SELECT request_id, entry_no, collection_id, start_ts, end_ts, reason, CASE
    WHEN collection_id IS NULL OR beginning IS NULL OR ending IS NULL OR reason IS NULL THEN 'missing_field'
    WHEN start_ts IS NULL OR end_ts IS NULL THEN 'bad_time'
    WHEN end_ts < start_ts + INTERVAL 1 SECOND THEN 'too_short'
    WHEN length(reason) > 255 THEN 'long_text'
    WHEN collection_id NOT IN (SELECT collection_id FROM collections) THEN 'unregistered'
END AS problem
FROM typed
