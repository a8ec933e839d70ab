WITH bounded AS (FROM gaps UNION ALL BY NAME FROM reasons),
spans AS (
    SELECT gap_id AS k, s.start_ts, s.end_ts
    FROM {{stretches_between_bounds}} s JOIN gaps g ON OVERLAP(g, s)
    WHERE NOT EXISTS (FROM reasons r WHERE OVERLAP(r, s))
)
SELECT gap_id, collection_id, m.start_ts, m.end_ts, EXISTS (FROM reasons r WHERE OVERLAP(r, g)) AS partly_explained
FROM {{merged_spans}} m JOIN gaps g ON gap_id = k
