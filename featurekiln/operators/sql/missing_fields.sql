-- Missing required fields of the current events.
WITH cur AS (SELECT * FROM raw_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq DESC) = 1)
SELECT count(*) FILTER (WHERE event_id IS NULL OR event_id = '') AS null_event_id_count,
  count(*) FILTER (WHERE entity_id IS NULL OR entity_id = '') AS null_entity_id_count,
  count(*) FILTER (WHERE event_type IS NULL OR event_type = '') AS null_event_type_count,
  count(*) FILTER (WHERE event_ts IS NULL) AS null_event_ts_count,
  count(*) FILTER (WHERE schema_version IS NULL OR schema_version = '') AS null_schema_version_count,
  count(*) FILTER (WHERE session_id IS NULL OR session_id = '') AS null_session_id_count,
  count(*) FILTER (WHERE page IS NULL OR page = '') AS null_page_count
FROM cur
