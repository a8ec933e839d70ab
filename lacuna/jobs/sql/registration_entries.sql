SELECT *, entry ->> 'short_name' AS shortname, entry ->> 'version' AS versionid,
    shortname || '___' || replace(versionid, '.', '_') AS collection_id
FROM (
    SELECT request_id, received_at, forced, unnest(entries) AS entry, generate_subscripts(entries, 1)::INT AS entry_no
    FROM {{registration_requests}}
    WHERE NOT rejected
)
