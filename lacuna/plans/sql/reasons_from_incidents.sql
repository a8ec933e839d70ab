WITH tiles AS (SELECT t.*, incident_id FROM {{gap_reason_overlay}} t JOIN {{outage_incidents}} USING (gap_id)),
commonest AS (
    SELECT incident_id, reason, count(DISTINCT gap_id) AS explained_gaps
    FROM tiles
    WHERE reason != ''
    GROUP BY incident_id, reason
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY explained_gaps DESC, reason) = 1
)
SELECT gap_id, collection_id, start_ts, end_ts, commonest.*
FROM tiles JOIN commonest USING (incident_id)
WHERE tiles.reason IS NULL AND LENGTH_US(tiles) >= 1000000
