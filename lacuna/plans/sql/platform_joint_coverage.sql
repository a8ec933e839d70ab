WITH members AS (
    SELECT collection_id, split_part(collection_id, '_', 1) AS platform, coalesce(short_name, collection_id) AS product
    FROM {{split_ids}}
),
sizes AS (SELECT platform AS k, count(DISTINCT product) AS product_count FROM members GROUP BY ALL),
bounded AS (
    SELECT platform AS collection_id, product, start_ts, end_ts
    FROM {{time_with_data}} JOIN members USING (collection_id)
),
spans AS (
    SELECT k, start_ts, end_ts
    FROM {{stretches_between_bounds}} s JOIN sizes ON k = s.collection_id
    WHERE product_count = (SELECT count(DISTINCT product) FROM bounded d WHERE OVERLAP(d, s))
)
SELECT k AS platform, start_ts, end_ts, product_count FROM {{merged_spans}} JOIN sizes USING (k)
