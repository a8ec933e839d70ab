WITH arrivals AS (
    SELECT *, date_trunc('week', received_at)::DATE AS week_start
    FROM {{event_covers}} SEMI JOIN collections USING (collection_id)
    WHERE kind = 'ingest'
),
watched AS {{watched_time}},
bounded AS (FROM arrivals UNION ALL BY NAME FROM watched),
counted AS (
    SELECT s.collection_id, LENGTH_US(s) AS length_us,
        (SELECT min(week_start) FROM arrivals a WHERE OVERLAP(a, s)) AS first_week
    FROM {{stretches_between_bounds}} s JOIN watched ON OVERLAP(watched, s)
)
SELECT collection_id, week_start,
    coalesce(sum(length_us) FILTER (first_week = week_start), 0)::BIGINT AS newly_covered_us,
    coalesce(sum(length_us) FILTER (first_week IS NULL OR first_week > week_start), 0)::BIGINT AS missing_us
FROM (SELECT DISTINCT collection_id, week_start FROM arrivals) LEFT JOIN counted USING (collection_id)
GROUP BY ALL
