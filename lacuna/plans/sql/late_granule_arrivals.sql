WITH arrivals AS (
    SELECT collection_id, start_ts,
        max(start_ts) OVER (
            PARTITION BY collection_id ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS front
    FROM (SELECT DISTINCT * FROM granule_events WHERE kind = 'ingest' AND start_ts IS NOT NULL)
)
SELECT collection_id, count(*) AS event_count, count(*) FILTER (start_ts < front) AS late_count,
    max(epoch_us(front) - epoch_us(start_ts)) FILTER (start_ts < front) AS max_behind_us
FROM arrivals
GROUP BY ALL
