WITH RECURSIVE links AS (SELECT gap_a, gap_b FROM {{overlapping_platform_gaps}} WHERE 2 * overlap_us >= longer_us),
connected (gap_id, other_id) AS (
    SELECT gap_a, gap_b FROM links
    UNION
    SELECT gap_id, gap_b FROM connected JOIN links ON gap_a = other_id
)
SELECT connected.gap_id, min(other_id) AS incident_id, count(*) AS gap_count,
    count(DISTINCT collection_id) AS collection_count,
    min(start_ts) AS incident_start, max(end_ts) AS incident_end
FROM connected JOIN gaps ON gaps.gap_id = other_id
GROUP BY ALL
