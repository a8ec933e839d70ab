SELECT collection_id,
    CASE
        WHEN contains(collection_id, '___') THEN regexp_extract(
            collection_id, '(?s)^(.*)___(.*)$', 1
        ) END AS short_name,
    CASE
        WHEN contains(collection_id, '___') THEN regexp_extract(
            collection_id, '(?s)^(.*)___(.*)$', 2
        ) END AS version_part,
    replace(version_part, '_', '.') AS version_id,
    short_name || '_' || version_part || '_filtered_time_gaps.csv' AS file_name
FROM collections
