WITH closed AS (
    SELECT collection_id, start_ts, least(end_ts, TIMESTAMP '2025-07-01') AS end_ts
    FROM gaps
    WHERE year(gaps.end_ts) != 9999 AND start_ts < TIMESTAMP '2025-07-01'
),
instants AS (
    SELECT start_ts AS instant FROM closed
    UNION
    SELECT unnest(range(date_trunc('day', min(start_ts))::TIMESTAMP, max(end_ts), INTERVAL 1 DAY)) FROM closed
),
levels AS (
    SELECT instant, count(DISTINCT collection_id) AS level
    FROM instants JOIN closed ON start_ts <= instant AND instant < end_ts GROUP BY ALL
)
SELECT instant::DATE AS gap_day, level AS peak_collections, instant AS peak_at
FROM levels
QUALIFY row_number() OVER (PARTITION BY instant::DATE ORDER BY level DESC, instant) = 1
