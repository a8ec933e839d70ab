WITH ingests AS (FROM {{event_covers}} WHERE kind = 'ingest'),
ended AS (SELECT collection_id, end_ts, min(event_id) AS event_id FROM ingests GROUP BY ALL),
started AS (SELECT collection_id, start_ts, min(event_id) AS event_id FROM ingests GROUP BY ALL)
SELECT gap_id, g.collection_id, ended.event_id AS before_event_id, ended.end_ts AS before_end,
    started.event_id AS after_event_id, started.start_ts AS after_start
FROM gaps g
    ASOF LEFT JOIN ended ON ended.collection_id = g.collection_id AND g.start_ts >= ended.end_ts
    ASOF LEFT JOIN started ON started.collection_id = g.collection_id AND g.end_ts <= started.start_ts
