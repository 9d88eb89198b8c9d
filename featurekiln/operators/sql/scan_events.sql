-- Number of current events.
SELECT count(DISTINCT event_id) AS raw_event_count FROM raw_events
