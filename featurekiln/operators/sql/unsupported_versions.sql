-- Versions seen, those unsupported (supported: 1.0.0), and their event count.
WITH cur AS (SELECT * FROM raw_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq DESC) = 1),
v AS (SELECT schema_version, count(*) AS n FROM cur WHERE schema_version IS NOT NULL AND schema_version <> '' GROUP BY 1)
SELECT coalesce(list_sort(list(schema_version)), []::VARCHAR[]) AS schema_versions_seen,
  coalesce(list_sort(list(schema_version) FILTER (WHERE schema_version NOT IN ('1.0.0'))), []::VARCHAR[]) AS unsupported_schema_versions,
  coalesce(sum(n) FILTER (WHERE schema_version NOT IN ('1.0.0')), 0)::BIGINT AS unsupported_schema_version_count
FROM v
