-- Purchases strictly after each stored as-of time and within 24 hours.
WITH cur AS (SELECT * FROM raw_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq DESC) = 1),
keys AS (SELECT DISTINCT entity_id, as_of_ts FROM offline_features),
p AS (SELECT entity_id, event_ts, price FROM cur WHERE event_type = 'purchase' AND entity_id IS NOT NULL AND event_ts IS NOT NULL)
SELECT k.entity_id, timezone('UTC', k.as_of_ts) AS as_of_ts,
  CASE WHEN count(p.event_ts) > 0 THEN 1 ELSE 0 END::BIGINT AS purchased,
  round(coalesce(sum(coalesce(TRY_CAST(p.price AS DECIMAL(28,6)), 0)), 0), 2)::DOUBLE AS purchase_value
FROM keys k LEFT JOIN p ON p.entity_id = k.entity_id AND p.event_ts > k.as_of_ts AND p.event_ts <= k.as_of_ts + INTERVAL 24 HOUR
GROUP BY k.entity_id, k.as_of_ts
