-- The maximal gaps once the routed notifications have acted on the stored ones, in order of publication.
WITH initial AS (FROM gaps),
granules AS (
    SELECT *, WALL_TIME(beginning) AS start_ts, WALL_TIME(ending) AS granule_end
    FROM {{topic_deliveries}} SEMI JOIN collections USING (collection_id)
    WHERE kind IS NOT NULL
),
changes AS (
    SELECT *, COVER_END(granule_end) AS end_ts, (published_at, kind = 'delete') AS turn
    FROM granules
    WHERE start_ts < end_ts
)
SELECT * FROM {{initial_after_changes}}
