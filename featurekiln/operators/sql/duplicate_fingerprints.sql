-- Surplus events per fingerprint.
WITH cur AS (SELECT * FROM raw_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq DESC) = 1)
SELECT coalesce(sum(n - 1), 0)::BIGINT AS potential_duplicate_event_count
FROM (SELECT count(*) AS n FROM cur GROUP BY entity_id, event_type, event_ts, session_id, coalesce(product_id, '')) WHERE n > 1
