WITH reported AS {{gaps_after_topic}}
SELECT * FROM {{report_rows}}
