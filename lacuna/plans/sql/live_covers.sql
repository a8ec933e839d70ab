SELECT * FROM {{event_covers}} WHERE event_id IN (SELECT event_id FROM {{live_events}})
