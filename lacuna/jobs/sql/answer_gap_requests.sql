WITH asked AS (
    SELECT v.*, if(v.use_tolerance, coalesce(granulegap, 0), 0)::BIGINT * 1000000 AS tolerance_us,
        coalesce(v.start_date::TIMESTAMP, '-infinity') AS start_ts,
        coalesce(v.end_date::TIMESTAMP, 'infinity') AS end_ts
    FROM {{validate_gap_requests}} v
        JOIN get_requests USING (request_id) LEFT JOIN tolerances ON shortname = short_name AND versionid = version_id
    WHERE status = 'ok'
),
shown AS (
    SELECT DISTINCT request_id, greatest(g.start_ts, r.start_ts) AS start_ts, least(g.end_ts, r.end_ts) AS end_ts,
        reason
    FROM asked JOIN gaps g ON OVERLAP(g, asked) LEFT JOIN reasons r ON OVERLAP(r, g) AND OVERLAP(r, asked)
    WHERE SHARED_US(g, r) >= tolerance_us AND NOT (known_gap AND reason IS NOT NULL)
),
marked AS (
    SELECT *, year(end_ts) = 9999 AND start_ts = max(start_ts) OVER (PARTITION BY request_id) AS ongoing FROM shown
)
SELECT request_id, start_ts, if(ongoing, TIMESTAMP '2025-07-01', end_ts) AS end_ts, if(ongoing, NULL, reason) AS reason
FROM marked
