WITH reports AS (
    SELECT collection_id, count(*) AS row_count, min(gap_begin) AS first_begin, max(gap_end) AS last_end
    FROM {{weekly_gap_report}}
    GROUP BY ALL
),
asked AS (
    SELECT *, replace(version_id, '.', '_') AS version_part,
        nullif(short_name, '') || '___' || nullif(version_part, '') AS collection_id
    FROM get_requests
    WHERE endpoint = 'report'
)
SELECT request_id, CASE WHEN collection_id IS NULL THEN 400 WHEN row_count IS NULL THEN 404 ELSE 200 END AS status_code,
    if(status_code = 200, short_name || '_' || version_part || '_filtered_time_gaps.csv', NULL) AS file_name,
    if(status_code = 200, if(lower(output_format) = 'csv', 'text/csv', 'text/plain'), NULL) AS content_type,
    row_count, first_begin, last_end
FROM asked LEFT JOIN reports USING (collection_id)
