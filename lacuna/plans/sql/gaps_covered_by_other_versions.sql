WITH offered AS MATERIALIZED (
    SELECT own.collection_id, other.collection_id AS other_collection_id, start_ts, end_ts
    FROM {{split_ids}} own
        JOIN {{split_ids}} other ON other.short_name = own.short_name AND other.collection_id != own.collection_id
        JOIN {{time_with_data}} d ON d.collection_id = other.collection_id
)
SELECT gap_id, g.collection_id, other_collection_id,
    greatest(g.start_ts, o.start_ts) AS start_ts, least(g.end_ts, o.end_ts) AS end_ts
FROM gaps g JOIN offered o ON OVERLAP(g, o)
