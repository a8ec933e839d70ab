WITH landed AS (
    SELECT short_name, version_id, count(*) AS landed, count(entries) AS good FROM {{parsed_pages}} GROUP BY ALL
),
listed AS (
    SELECT short_name, version_id, count(*) AS listed, count(DISTINCT granule_id) AS ids
    FROM {{page_entries}} GROUP BY ALL
)
SELECT short_name, version_id, granule_hits AS expected, coalesce(landed.landed, 0) AS page_count,
    coalesce(landed.landed - good, 0) AS bad_pages, coalesce(listed.listed, 0) AS fetched,
    coalesce(ids, 0) AS distinct_granules,
    CASE
        WHEN expected IS NULL THEN 'unknown'
        WHEN distinct_granules = expected THEN 'complete'
        WHEN page_count = 0 THEN 'not_started'
        WHEN distinct_granules < expected THEN 'short'
        ELSE 'excess'
    END AS status
FROM catalog_collections FULL JOIN landed USING (short_name, version_id) LEFT JOIN listed USING (short_name, version_id)
