-- Lag of the newest snapshot behind the newest event (thresholds 300 s and 1800 s).
WITH cur AS (SELECT * FROM raw_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq DESC) = 1),
x AS (SELECT (SELECT max(event_ts) FROM cur) AS r, (SELECT max(as_of_ts) FROM offline_features) AS f),
y AS (SELECT r, f, abs(epoch_us(r) - epoch_us(f)) / 1000000.0 AS lag FROM x)
SELECT CASE WHEN r IS NULL OR f IS NULL THEN 'unavailable' WHEN lag >= 1800 THEN 'error' WHEN lag >= 300 THEN 'warning' ELSE 'ok' END AS status,
  timezone('UTC', r) AS raw_event_max_ts, timezone('UTC', f) AS feature_max_ts, lag::DOUBLE AS lag_seconds,
  300::BIGINT AS warning_lag_seconds, 1800::BIGINT AS error_lag_seconds
FROM y
