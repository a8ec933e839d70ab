SELECT event_id, gap_id, g.collection_id, c.start_ts AS granule_start, granule_end, g.start_ts AS gap_start,
    g.end_ts AS gap_end
FROM gaps g JOIN {{event_covers}} c ON OVERLAP(c, g)
WHERE kind = 'delete'
