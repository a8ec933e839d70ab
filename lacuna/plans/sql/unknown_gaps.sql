SELECT gap_id, collection_id, start_ts, if(year(g.end_ts) = 9999, TIMESTAMP '2025-07-01', g.end_ts) AS end_ts
FROM gaps g JOIN {{effective_tolerances}} USING (collection_id)
WHERE LENGTH_US(g) >= tolerance::BIGINT * 1000000 AND NOT EXISTS (FROM reasons r WHERE OVERLAP(r, g))
