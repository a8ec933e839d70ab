-- Each usable event once, with its cover as start_ts and end_ts.
SELECT DISTINCT event_id, collection_id, kind, received_at, start_ts, COVER_END(e.end_ts) AS end_ts,
    e.end_ts AS granule_end
FROM granule_events e
WHERE start_ts < COVER_END(e.end_ts)
