-- The stretches between consecutive bounds of the caller's bounded(collection_id, start_ts, end_ts).
SELECT collection_id, t AS start_ts, lead(t) OVER (PARTITION BY collection_id ORDER BY t) AS end_ts
FROM (SELECT collection_id, start_ts AS t FROM bounded UNION SELECT collection_id, end_ts FROM bounded)
QUALIFY end_ts IS NOT NULL
