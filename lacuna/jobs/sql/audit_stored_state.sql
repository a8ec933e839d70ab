WITH findings AS (
    SELECT collection_id, temporal_extent_start AS start_ts, temporal_extent_end AS end_ts,
        [if(start_ts >= end_ts, 'bad_extent', NULL)] AS rules
    FROM collections
    UNION ALL
    SELECT collection_id, start_ts, end_ts, [
        if(start_ts >= end_ts, 'bad_gap', NULL),
        if(temporal_extent_start IS NULL, 'orphan_gap', NULL),
        if(EXISTS (FROM gaps other WHERE other.gap_id != g.gap_id AND OVERLAP(other, g)), 'gap_overlap', NULL),
        if(
            EXISTS (FROM gaps other WHERE other.collection_id = g.collection_id AND other.end_ts = g.start_ts),
            'gap_touches', NULL
        ),
        if(start_ts < temporal_extent_start OR end_ts > temporal_extent_end, 'outside_extent', NULL)
    ]
    FROM gaps g LEFT JOIN collections USING (collection_id)
    UNION ALL
    SELECT collection_id, start_ts, end_ts, [
        if(LENGTH_US(r) < 1000000, 'short_reason', NULL),
        if(length(reason) > 255, 'long_text', NULL),
        if((SELECT count(*) FROM reasons other WHERE OVERLAP(other, r)) > 1, 'reason_overlap', NULL),
        if(collection_id NOT IN (SELECT collection_id FROM collections), 'orphan_reason', NULL)
    ]
    FROM reasons r
)
SELECT *
FROM (SELECT unnest(rules) AS rule_name, collection_id, start_ts, end_ts FROM findings) WHERE rule_name IS NOT NULL
