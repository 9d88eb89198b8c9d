-- Size and time range of the raw table.
WITH cur AS (SELECT * FROM raw_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq DESC) = 1)
SELECT count(*) AS total_events, count(DISTINCT entity_id) AS distinct_entities,
  timezone('UTC', min(event_ts)) AS min_event_ts, timezone('UTC', max(event_ts)) AS max_event_ts
FROM cur
