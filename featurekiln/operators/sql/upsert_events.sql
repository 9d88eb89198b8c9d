-- The keyed raw table: latest arrival of each event id.
WITH cur AS (SELECT * FROM raw_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq DESC) = 1)
SELECT event_id, entity_id, event_type, timezone('UTC', event_ts) AS event_ts, schema_version, session_id, page,
  product_id, category, price, attributes_json, ingest_seq
FROM cur
