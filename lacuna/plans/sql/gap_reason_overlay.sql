SELECT gap_id, g.collection_id, greatest(g.start_ts, r.start_ts) AS start_ts, least(g.end_ts, r.end_ts) AS end_ts,
    reason
FROM gaps g LEFT JOIN reasons r ON OVERLAP(r, g)
