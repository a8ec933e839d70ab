WITH newest AS (FROM gaps QUALIFY row_number() OVER (PARTITION BY collection_id ORDER BY start_ts DESC) = 1),
shown AS (
    SELECT collection_id, start_ts, if(year(g.end_ts) = 9999, TIMESTAMP '2025-07-01', g.end_ts) AS end_ts,
        coalesce(year(g.end_ts) = 9999, false) AS is_open
    FROM collections LEFT JOIN newest g USING (collection_id)
)
SELECT *, LENGTH_US(shown) AS length_us FROM shown
