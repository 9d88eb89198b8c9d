-- Stored snapshots after appending the newly computed ones.
WITH cur AS (SELECT * FROM raw_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq DESC) = 1)
SELECT ((SELECT count(*) FROM offline_features) + (SELECT count(DISTINCT entity_id) FROM cur WHERE entity_id IS NOT NULL))::BIGINT AS feature_snapshot_count
