WITH arrivals AS (FROM {{event_covers}} WHERE kind = 'ingest' AND received_at >= TIMESTAMP '2025-05-01'),
bounded AS (FROM arrivals UNION ALL BY NAME FROM gaps),
pieces AS (
    SELECT gap_id, s.collection_id, LENGTH_US(s) AS length_us,
        (SELECT min(received_at) FROM arrivals a WHERE OVERLAP(a, s)) AS filled_at
    FROM {{stretches_between_bounds}} s JOIN gaps g ON OVERLAP(g, s)
)
SELECT gap_id, collection_id, sum(if(filled_at IS NULL, 0, length_us))::BIGINT AS filled_us,
    min(filled_at) AS first_fill_at,
    if(count(filled_at) = count(*), max(filled_at), NULL) AS closed_at
FROM pieces
GROUP BY gap_id, collection_id
