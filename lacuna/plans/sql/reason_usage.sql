SELECT r.collection_id, r.start_ts, r.end_ts, count(gap_id) AS gap_count,
    sum(if(gap_id IS NULL, 0, SHARED_US(r, g)))::BIGINT AS gap_us,
    CASE gap_us WHEN 0 THEN 'stale' WHEN LENGTH_US(r) THEN 'in_full' ELSE 'partly' END AS verdict
FROM reasons r LEFT JOIN gaps g ON OVERLAP(r, g)
GROUP BY r.collection_id, r.start_ts, r.end_ts
