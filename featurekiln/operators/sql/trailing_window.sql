-- Window flags of every current event.
WITH cur AS (SELECT * FROM raw_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq DESC) = 1),
t AS (SELECT max(event_ts) AS T FROM cur)
SELECT event_id, entity_id, timezone('UTC', event_ts) AS event_ts,
  coalesce(event_ts >= T - INTERVAL 1 HOUR, false) AS in_1h,
  coalesce(event_ts >= T - INTERVAL 24 HOUR, false) AS in_24h
FROM cur, t
