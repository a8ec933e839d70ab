WITH reported AS (FROM gaps)
SELECT * FROM {{report_rows}}
