-- The stored gaps once the caller's removed covers are ingested.
WITH kept AS (SELECT * FROM gaps g WHERE EXISTS (FROM removed c WHERE OVERLAP(c, g)))
SELECT collection_id, start_ts, end_ts, true AS changed FROM {{kept_minus_removed}}
UNION ALL
SELECT collection_id, start_ts, end_ts, false FROM gaps ANTI JOIN kept USING (gap_id)
