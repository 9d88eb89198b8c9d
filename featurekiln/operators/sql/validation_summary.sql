-- One validation verdict over the raw events.
WITH cur AS (SELECT * FROM raw_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq DESC) = 1),
v AS (SELECT schema_version, count(*) AS n FROM cur WHERE schema_version IS NOT NULL AND schema_version <> '' GROUP BY 1),
d AS (SELECT coalesce(sum(n - 1), 0)::BIGINT AS duplicate_event_id_count
      FROM (SELECT event_id, count(DISTINCT ingest_seq) AS n FROM raw_events GROUP BY event_id) WHERE n > 1),
f AS (SELECT coalesce(sum(n - 1), 0)::BIGINT AS potential_duplicate_event_count
      FROM (SELECT count(*) AS n FROM cur GROUP BY entity_id, event_type, event_ts, session_id, coalesce(product_id, '')) WHERE n > 1),
m AS (SELECT count(*) FILTER (WHERE event_id IS NULL OR event_id = '') AS null_event_id_count,
  count(*) FILTER (WHERE entity_id IS NULL OR entity_id = '') AS null_entity_id_count,
  count(*) FILTER (WHERE event_type IS NULL OR event_type = '') AS null_event_type_count,
  count(*) FILTER (WHERE event_ts IS NULL) AS null_event_ts_count,
  count(*) FILTER (WHERE schema_version IS NULL OR schema_version = '') AS null_schema_version_count,
  count(*) FILTER (WHERE session_id IS NULL OR session_id = '') AS null_session_id_count,
  count(*) FILTER (WHERE page IS NULL OR page = '') AS null_page_count FROM cur),
u AS (SELECT coalesce(list_sort(list(schema_version)), []::VARCHAR[]) AS schema_versions_seen,
        coalesce(list_sort(list(schema_version) FILTER (WHERE schema_version NOT IN ('1.0.0'))), []::VARCHAR[]) AS unsupported_schema_versions,
        coalesce(sum(n) FILTER (WHERE schema_version NOT IN ('1.0.0')), 0)::BIGINT AS unsupported_schema_version_count
      FROM v)
SELECT CASE WHEN duplicate_event_id_count + potential_duplicate_event_count + null_event_id_count + null_entity_id_count
    + null_event_type_count + null_event_ts_count + null_schema_version_count + null_session_id_count + null_page_count
    + unsupported_schema_version_count = 0 THEN 'ok' ELSE 'warning' END AS status,
  duplicate_event_id_count, potential_duplicate_event_count, null_event_id_count, null_entity_id_count,
  null_event_type_count, null_event_ts_count, null_schema_version_count, null_session_id_count, null_page_count,
  unsupported_schema_version_count, schema_versions_seen, unsupported_schema_versions
FROM d, f, m, u
