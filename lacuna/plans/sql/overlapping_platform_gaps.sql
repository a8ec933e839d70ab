-- Every ordered pair of closed gaps that overlap on one platform; each gap is also paired with itself.
SELECT a.gap_id AS gap_a, b.gap_id AS gap_b, a.collection_id AS collection_a, b.collection_id AS collection_b,
    SHARED_US(a, b) AS overlap_us, greatest(LENGTH_US(a), LENGTH_US(b)) AS longer_us
FROM gaps a JOIN gaps b
    ON split_part(a.collection_id, '_', 1) = split_part(b.collection_id, '_', 1) AND a.start_ts < b.end_ts
        AND b.start_ts < a.end_ts
WHERE year(a.end_ts) != 9999 AND year(b.end_ts) != 9999
