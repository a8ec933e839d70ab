WITH bounded AS {{live_covers}},
alone AS (
    SELECT s.collection_id, s.start_ts, s.end_ts, min(event_id) AS event_id
    FROM {{stretches_between_bounds}} s JOIN bounded c ON OVERLAP(c, s)
    GROUP BY ALL
    HAVING count(*) = 1
)
SELECT event_id, collection_id, count(*) AS lost_stretches, sum(LENGTH_US(alone))::BIGINT AS lost_us
FROM alone
GROUP BY ALL
