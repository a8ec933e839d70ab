WITH watched AS {{watched_time}},
bounded AS (FROM watched UNION ALL BY NAME FROM gaps UNION ALL BY NAME FROM reasons),
spans AS (
    SELECT s.start_ts, s.end_ts, {
        'id': s.collection_id,
        'coverage': CASE WHEN gap_id IS NULL THEN 'covered' WHEN reason IS NULL THEN 'unknown_gap' ELSE 'known_gap' END
    } AS k
    FROM {{stretches_between_bounds}} s
        JOIN watched ON OVERLAP(watched, s) LEFT JOIN gaps g ON OVERLAP(g, s) LEFT JOIN reasons r ON OVERLAP(r, s)
)
SELECT k.id AS collection_id, start_ts, end_ts, k.coverage AS coverage FROM {{merged_spans}}
