SELECT collection_id,
    (row_number() OVER (PARTITION BY collection_id ORDER BY LENGTH_US(g) DESC, start_ts))::INT AS gap_rank,
    gap_id, start_ts, end_ts, LENGTH_US(g) AS length_us, EXISTS (FROM reasons r WHERE OVERLAP(r, g)) AS has_reason
FROM gaps g
WHERE year(end_ts) != 9999
QUALIFY gap_rank <= 10
