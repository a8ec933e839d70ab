WITH kept AS {{watched_time}}, removed AS (FROM gaps)
FROM {{kept_minus_removed}}
