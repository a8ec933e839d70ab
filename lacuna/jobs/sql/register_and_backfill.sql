WITH outcomes AS {{register_collections}}
SELECT * FROM {{backfilled_gaps}}
