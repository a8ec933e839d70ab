SELECT short_name, version_id, granule_id, start_ts, end_ts,
    count(*) OVER (PARTITION BY short_name, version_id, granule_id) AS times_listed
FROM {{page_entries}}
WHERE granule_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY short_name, version_id, granule_id ORDER BY fetched_at DESC, page_id DESC, entry_no DESC
) = 1
