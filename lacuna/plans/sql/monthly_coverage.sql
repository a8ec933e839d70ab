WITH months AS (
    SELECT collection_id, month_start::DATE AS month_start, greatest(start_ts, month_start) AS start_ts,
        least(end_ts, month_start + INTERVAL 1 MONTH) AS end_ts
    FROM (
        SELECT *, unnest(range(date_trunc('month', start_ts)::TIMESTAMP, end_ts, INTERVAL 1 MONTH)) AS month_start
        FROM {{watched_time}}
    )
)
SELECT m.collection_id, month_start, max(LENGTH_US(m)) AS watched_us,
    sum(if(gap_id IS NULL, 0, SHARED_US(m, g)))::BIGINT AS gap_us,
    count(gap_id) AS gap_count, (watched_us - gap_us) / watched_us AS covered_share
FROM months m LEFT JOIN gaps g ON OVERLAP(g, m)
GROUP BY m.collection_id, month_start
