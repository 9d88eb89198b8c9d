-- Latest event time of the current events.
WITH cur AS (SELECT * FROM raw_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq DESC) = 1)
SELECT timezone('UTC', max(event_ts)) AS as_of_ts FROM cur
