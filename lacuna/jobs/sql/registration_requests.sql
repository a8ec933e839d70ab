SELECT request_id, received_at, JSON_LIST(body, '$.collections') AS entries,
    coalesce(lower(TRY_CAST(body AS JSON) ->> '$.backfill') = 'force', false) AS forced,
    coalesce(
        len([entry FOR entry IN entries IF (entry ->> 'short_name') IS NULL OR (entry ->> 'version') IS NULL]) > 0, true
    ) AS rejected
FROM post_requests
WHERE endpoint = 'config'
