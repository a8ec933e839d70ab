WITH reopened AS (FROM {{event_covers}} SEMI JOIN collections USING (collection_id) WHERE kind = 'delete')
SELECT * FROM {{gaps_after_deletion}}
