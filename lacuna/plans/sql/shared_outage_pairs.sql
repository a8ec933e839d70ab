WITH totals AS (
    SELECT collection_id, sum(LENGTH_US(gaps)) AS total_us FROM gaps WHERE year(end_ts) != 9999 GROUP BY ALL
),
pairs AS (
    SELECT collection_a, collection_b, sum(overlap_us)::BIGINT AS shared_us
    FROM {{overlapping_platform_gaps}}
    WHERE collection_a < collection_b
    GROUP BY ALL
)
SELECT pairs.*, (a.total_us + b.total_us - shared_us)::BIGINT AS either_us, shared_us / either_us AS similarity
FROM pairs JOIN totals a ON a.collection_id = collection_a JOIN totals b ON b.collection_id = collection_b
WHERE 4 * shared_us >= either_us
