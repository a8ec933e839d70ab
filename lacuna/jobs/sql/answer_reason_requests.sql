WITH asked AS (
    SELECT request_id, short_name || '___' || replace(version_id, '.', '_') AS collection_id,
        if(start_date IS NULL, TIMESTAMP '-infinity', WALL_TIME(start_date)) AS start_ts,
        if(end_date IS NULL, TIMESTAMP 'infinity', WALL_TIME(end_date)) AS end_ts
    FROM get_requests
    WHERE endpoint = 'reasons' AND short_name != '' AND version_id != ''
)
SELECT request_id, r.start_ts AS start_time, r.end_ts AS end_time, reason
FROM asked JOIN reasons r ON OVERLAP(r, asked)
WHERE asked.start_ts < asked.end_ts
