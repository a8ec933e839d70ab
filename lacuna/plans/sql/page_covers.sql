SELECT collection_id, start_ts, COVER_END(e.end_ts) AS end_ts
FROM {{page_entries}} e WHERE start_ts < COVER_END(e.end_ts)
