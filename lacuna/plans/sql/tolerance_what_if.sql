WITH judged AS (
    SELECT collection_id, tolerance_seconds, LENGTH_US(g) AS length_us,
        length_us >= tolerance_seconds::BIGINT * 1000000 AS is_kept
    FROM (SELECT collection_id, unnest([0, 1, 5, 60, 3600, 86400]) AS tolerance_seconds FROM collections)
        LEFT JOIN gaps g USING (collection_id)
)
SELECT collection_id, tolerance_seconds, count(*) FILTER (is_kept) AS kept_gaps,
    count(*) FILTER (NOT is_kept) AS hidden_gaps,
    coalesce(sum(length_us) FILTER (NOT is_kept), 0)::BIGINT AS hidden_us
FROM judged
GROUP BY ALL
