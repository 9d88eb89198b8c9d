-- Versions seen against the supported list (1.0.0).
WITH cur AS (SELECT * FROM raw_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq DESC) = 1),
v AS (SELECT schema_version, count(*) AS n FROM cur WHERE schema_version IS NOT NULL AND schema_version <> '' GROUP BY 1),
r AS (
  SELECT coalesce(list_sort(list(schema_version)), []::VARCHAR[]) AS seen,
    coalesce(list_sort(list(schema_version) FILTER (WHERE schema_version IN ('1.0.0'))), []::VARCHAR[]) AS compatible,
    coalesce(list_sort(list(schema_version) FILTER (WHERE schema_version NOT IN ('1.0.0'))), []::VARCHAR[]) AS incompatible,
    coalesce(sum(n) FILTER (WHERE schema_version IN ('1.0.0')), 0)::BIGINT AS compatible_event_count,
    coalesce(sum(n) FILTER (WHERE schema_version NOT IN ('1.0.0')), 0)::BIGINT AS incompatible_event_count
  FROM v)
SELECT ['1.0.0'] AS supported_versions, seen AS schema_versions_seen, compatible AS compatible_versions,
  incompatible AS incompatible_versions, compatible_event_count, incompatible_event_count,
  CASE WHEN len(incompatible) = 0 THEN 'ok' ELSE 'warning' END AS status,
  CASE WHEN len(incompatible) = 0 THEN 'All observed schema versions are supported.'
       ELSE 'Block new producers until the unsupported schema versions are remediated.' END AS recommended_action
FROM r
