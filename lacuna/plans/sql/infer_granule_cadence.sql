WITH starts AS (
    SELECT DISTINCT collection_id, epoch(date_trunc('second', start_ts))::BIGINT AS start_second
    FROM granule_events
    WHERE kind = 'ingest' AND start_ts IS NOT NULL
),
steps AS (
    SELECT collection_id,
        start_second - lag(start_second) OVER (PARTITION BY collection_id ORDER BY start_second) AS step
    FROM starts
    QUALIFY step IS NOT NULL
),
medians AS (
    SELECT collection_id, list(step ORDER BY step)[(count(*) + 1) // 2] AS cadence_seconds
    FROM steps GROUP BY collection_id
)
SELECT collection_id, count(*) AS step_count, cadence_seconds,
    sum(greatest(0, floor(step / cadence_seconds + 0.5) - 1))::BIGINT AS missing_granules
FROM steps JOIN medians USING (collection_id)
GROUP BY ALL
