-- Missing-value rate of each required column.
WITH cur AS (SELECT * FROM raw_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq DESC) = 1),
m AS (SELECT count(*) AS total, count(*) FILTER (WHERE event_id IS NULL OR event_id = '') AS null_event_id_count,
  count(*) FILTER (WHERE entity_id IS NULL OR entity_id = '') AS null_entity_id_count,
  count(*) FILTER (WHERE event_type IS NULL OR event_type = '') AS null_event_type_count,
  count(*) FILTER (WHERE event_ts IS NULL) AS null_event_ts_count,
  count(*) FILTER (WHERE schema_version IS NULL OR schema_version = '') AS null_schema_version_count,
  count(*) FILTER (WHERE session_id IS NULL OR session_id = '') AS null_session_id_count,
  count(*) FILTER (WHERE page IS NULL OR page = '') AS null_page_count FROM cur)
SELECT column_name, missing_count::BIGINT AS missing_count, total AS total_rows,
  CASE WHEN total > 0 THEN missing_count / total ELSE 0.0 END AS null_rate
FROM (
  SELECT 'event_id' AS column_name, null_event_id_count AS missing_count, total FROM m UNION ALL
  SELECT 'entity_id', null_entity_id_count, total FROM m UNION ALL
  SELECT 'event_type', null_event_type_count, total FROM m UNION ALL
  SELECT 'event_ts', null_event_ts_count, total FROM m UNION ALL
  SELECT 'schema_version', null_schema_version_count, total FROM m UNION ALL
  SELECT 'session_id', null_session_id_count, total FROM m UNION ALL
  SELECT 'page', null_page_count, total FROM m)
