-- The report rows for the caller's reported gaps.
WITH shown AS (
    SELECT g.collection_id, greatest(g.start_ts, r.start_ts) AS gap_begin, least(g.end_ts, r.end_ts) AS end_ts
    FROM reported g JOIN {{effective_tolerances}} t ON t.collection_id = g.collection_id
        LEFT JOIN reasons r ON OVERLAP(r, g)
    WHERE short_name IS NOT NULL AND SHARED_US(g, r) >= tolerance::BIGINT * 1000000
)
SELECT collection_id, gap_begin,
    if(
        year(end_ts) = 9999 AND gap_begin = max(gap_begin) OVER (PARTITION BY collection_id), TIMESTAMP '2025-07-01',
        end_ts
    ) AS gap_end
FROM shown
