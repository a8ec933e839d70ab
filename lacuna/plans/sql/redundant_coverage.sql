WITH bounded AS {{live_covers}},
depths AS (
    SELECT s.collection_id, s.start_ts, s.end_ts, count(*) AS depth
    FROM {{stretches_between_bounds}} s JOIN bounded c ON OVERLAP(c, s)
    GROUP BY ALL
)
SELECT collection_id, depth, sum(LENGTH_US(depths))::BIGINT AS time_us FROM depths GROUP BY ALL
