WITH typed AS (
    SELECT *, short_name || '___' || replace(version_id, '.', '_') AS id,
        if(
            regexp_full_match(start_date, '\d{4}-\d\d?-\d\d?') AND start_date >= '0001', TRY_CAST(start_date AS DATE),
            NULL
        ) AS first_day,
        if(
            regexp_full_match(end_date, '\d{4}-\d\d?-\d\d?') AND end_date >= '0001', TRY_CAST(end_date AS DATE), NULL
        ) AS last_day
    FROM get_requests
    WHERE endpoint = 'gaps'
),
rated AS (
    SELECT *, CASE
        WHEN coalesce(short_name, '') = '' OR coalesce(version_id, '') = '' THEN 'missing_name'
        WHEN lower(use_tolerance) NOT IN ('true', 'false') THEN 'bad_tolerance'
        WHEN lower(known_gap) NOT IN ('true', 'false') THEN 'bad_known_gap'
        WHEN start_date IS NOT NULL AND first_day IS NULL THEN 'bad_start'
        WHEN end_date IS NOT NULL AND last_day IS NULL THEN 'bad_end'
        WHEN first_day > last_day THEN 'bad_range'
        WHEN id NOT IN (SELECT collection_id FROM collections) THEN 'unregistered'
        ELSE 'ok'
    END AS status
    FROM typed
)
SELECT request_id, status, id AS collection_id, coalesce(lower(use_tolerance) = 'true', false) AS use_tolerance,
    coalesce(lower(known_gap) = 'true', false) AS known_gap, first_day AS start_date, last_day AS end_date
FROM rated
WHERE status = 'ok'
UNION ALL BY NAME
SELECT request_id, status FROM rated WHERE status != 'ok'
