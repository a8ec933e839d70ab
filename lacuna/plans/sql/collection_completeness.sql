WITH watched AS {{watched_time}},
clipped AS (
    SELECT g.collection_id, greatest(g.start_ts, w.start_ts) AS start_ts, least(g.end_ts, w.end_ts) AS end_ts
    FROM gaps g JOIN watched w ON OVERLAP(g, w)
),
measured AS (
    SELECT collection_id, LENGTH_US(g) AS length_us,
        (SELECT sum(SHARED_US(r, g)) FROM reasons r WHERE OVERLAP(r, g)) AS reason_us
    FROM clipped g
)
SELECT collection_id, max(LENGTH_US(w)) AS watched_us, count(length_us) AS gap_count,
    coalesce(sum(length_us), 0)::BIGINT AS gap_us,
    coalesce(max(length_us), 0) AS longest_gap_us, coalesce(sum(reason_us), 0)::BIGINT AS explained_us,
    (watched_us - gap_us) / watched_us AS covered_share
FROM watched w LEFT JOIN measured USING (collection_id)
GROUP BY collection_id
