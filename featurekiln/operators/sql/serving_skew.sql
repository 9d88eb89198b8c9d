-- For each request: the stored snapshot it would get, and which features differ from those of the events up to it.
WITH cur AS (SELECT * FROM raw_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq DESC) = 1),
stored AS (
  SELECT r.request_id, o.* EXCLUDE (entity_id) FROM lookup_requests r JOIN offline_features o ON o.entity_id = r.entity_id AND o.as_of_ts <= r.requested_at
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY as_of_ts DESC, feature_version DESC, last_active_ts DESC, write_seq DESC) = 1),
ev AS (
  SELECT r.request_id, c.*, event_ts >= requested_at - INTERVAL 1 HOUR AS in1, event_ts >= requested_at - INTERVAL 24 HOUR AS in24
  FROM lookup_requests r JOIN cur c ON c.entity_id = r.entity_id AND c.event_ts <= r.requested_at),
main AS (
  SELECT request_id,
    count(*) FILTER (WHERE in1 AND event_type = 'click') AS clicks_1h,
    count(*) FILTER (WHERE in24 AND event_type = 'click') AS clicks_24h,
    count(*) FILTER (WHERE in24 AND event_type = 'page_view') AS pv,
    count(DISTINCT CASE WHEN in24 THEN session_id END) AS sessions_24h,
    round_even(coalesce(sum(CASE WHEN in24 AND event_type = 'purchase' THEN coalesce(TRY_CAST(price AS DECIMAL(28,6)), 0) END), 0), 2)::DOUBLE AS purchase_value_24h
  FROM ev GROUP BY request_id),
cats AS (SELECT request_id, category, count(*) AS n, min(event_ts) AS first_ts FROM ev WHERE in24 AND category IS NOT NULL GROUP BY 1, 2),
dom AS (SELECT request_id, arg_min(category, (-n, first_ts, category)) AS dominant_category, max(n) AS top, sum(n) AS total FROM cats GROUP BY 1),
true_features AS (
  SELECT m.*, CASE WHEN pv = 0 THEN 0.0 ELSE round_even(clicks_24h::DECIMAL(18,0) / pv::DECIMAL(18,0), 4)::DOUBLE END AS ratio,
    d.dominant_category, coalesce(round_even(d.top::DECIMAL(18,0) / d.total::DECIMAL(18,0), 4)::DOUBLE, 0.0) AS share
  FROM main m LEFT JOIN dom d USING (request_id))
SELECT r.request_id, r.entity_id, timezone('UTC', r.requested_at) AS requested_at,
  s.request_id IS NOT NULL AS stored_found, t.request_id IS NOT NULL AS true_found, timezone('UTC', s.as_of_ts) AS stored_as_of_ts,
  (epoch_us(r.requested_at) - epoch_us(s.as_of_ts)) / 1000000.0 AS age_seconds,
  CASE WHEN s.request_id IS NULL OR t.request_id IS NULL THEN []::VARCHAR[] ELSE list_filter([
    CASE WHEN round_even(s.click_to_impression_ratio_24h, 4) IS DISTINCT FROM t.ratio THEN 'click_to_impression_ratio_24h' END,
    CASE WHEN s.clicks_1h IS DISTINCT FROM t.clicks_1h THEN 'clicks_1h' END,
    CASE WHEN s.dominant_category IS DISTINCT FROM t.dominant_category THEN 'dominant_category' END,
    CASE WHEN round_even(s.dominant_category_share, 4) IS DISTINCT FROM t.share THEN 'dominant_category_share' END,
    CASE WHEN round_even(s.purchase_value_24h, 2) IS DISTINCT FROM t.purchase_value_24h THEN 'purchase_value_24h' END,
    CASE WHEN s.sessions_24h IS DISTINCT FROM t.sessions_24h THEN 'sessions_24h' END], lambda x: x IS NOT NULL) END AS skewed_features
FROM lookup_requests r LEFT JOIN stored s USING (request_id) LEFT JOIN true_features t USING (request_id)
