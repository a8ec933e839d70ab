SELECT * EXCLUDE (entry), entry ->> 'id' AS granule_id, entry ->> 'time_start' AS time_start,
    entry ->> 'time_end' AS time_end,
    WALL_TIME(time_start) AS start_ts, WALL_TIME(time_end) AS end_ts
FROM (
    SELECT * EXCLUDE (body, entries), unnest(entries) AS entry, generate_subscripts(entries, 1)::INT AS entry_no
    FROM {{parsed_pages}}
)
