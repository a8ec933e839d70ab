WITH reopened AS (FROM {{delivered_covers}} WHERE kind = 'delete')
SELECT collection_id, start_ts, end_ts FROM {{gaps_after_deletion}}
