-- The maximal intervals of the caller's spans(k, start_ts, end_ts).
SELECT k, min(start_ts) AS start_ts, max(end_ts) AS end_ts, count(*) AS members
FROM (
    SELECT *,
        max(CASE WHEN reach >= start_ts THEN NULL ELSE start_ts END) OVER (PARTITION BY k ORDER BY start_ts) AS opener
    FROM (
        SELECT *,
            max(end_ts) OVER (
                PARTITION BY k ORDER BY start_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ) AS reach
        FROM spans
    )
)
GROUP BY k, opener
