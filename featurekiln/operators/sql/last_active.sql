-- Latest event time of each entity.
WITH cur AS (SELECT * FROM raw_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq DESC) = 1)
SELECT entity_id, timezone('UTC', max(event_ts)) AS last_active_ts FROM cur WHERE entity_id IS NOT NULL GROUP BY entity_id
