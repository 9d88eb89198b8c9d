-- Stored v1 snapshots against their recomputation.
WITH cur AS (SELECT * FROM raw_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq DESC) = 1),
times AS (SELECT DISTINCT as_of_ts AS A FROM offline_features),
ev AS (
  SELECT c.*, t.A,
    event_ts >= A - INTERVAL 1 HOUR AS in1,
    event_ts >= A - INTERVAL 24 HOUR AS in24
  FROM cur c JOIN times t ON c.event_ts <= t.A
  WHERE c.entity_id IS NOT NULL),
main AS (
  SELECT entity_id, A,
    count(*) FILTER (WHERE in1 AND event_type = 'click') AS clicks_1h,
    count(*) FILTER (WHERE in24 AND event_type = 'click') AS clicks_24h,
    count(*) FILTER (WHERE in24 AND event_type = 'page_view') AS pv,
    count(DISTINCT CASE WHEN in24 THEN session_id END) AS sessions_24h,
    round_even(coalesce(sum(CASE WHEN in24 AND event_type = 'purchase' THEN coalesce(TRY_CAST(price AS DECIMAL(28,6)), 0) END), 0), 2)::DOUBLE AS purchase_value_24h,
    max(event_ts) AS last_active_ts
  FROM ev GROUP BY entity_id, A),
cats AS (SELECT entity_id, A, category, count(*) AS n, min(event_ts) AS first_ts FROM ev WHERE in24 AND category IS NOT NULL GROUP BY 1, 2, 3),
dom AS (SELECT entity_id, A, arg_min(category, (-n, first_ts, category)) AS dominant_category, max(n) AS top, sum(n) AS total FROM cats GROUP BY 1, 2),
backfill AS (
  SELECT m.entity_id, m.A AS as_of_ts, 'v1' AS feature_version, clicks_1h::BIGINT AS clicks_1h,
    sessions_24h::BIGINT AS sessions_24h, purchase_value_24h, last_active_ts,
    CASE WHEN pv = 0 THEN 0.0 ELSE round_even(clicks_24h::DECIMAL(18,0) / pv::DECIMAL(18,0), 4)::DOUBLE END AS click_to_impression_ratio_24h,
    d.dominant_category,
    coalesce(round_even(d.top::DECIMAL(18,0) / d.total::DECIMAL(18,0), 4)::DOUBLE, 0.0) AS dominant_category_share
  FROM main m LEFT JOIN dom d USING (entity_id, A)),
stored AS (SELECT * FROM offline_features WHERE feature_version = 'v1'
  QUALIFY row_number() OVER (PARTITION BY entity_id, as_of_ts, feature_version ORDER BY last_active_ts DESC, write_seq DESC) = 1)
SELECT a.entity_id, timezone('UTC', a.as_of_ts) AS as_of_ts, b.entity_id IS NOT NULL AS recomputed_found,
  (b.entity_id IS NOT NULL AND NOT (a.clicks_1h IS NOT DISTINCT FROM b.clicks_1h
      AND a.sessions_24h IS NOT DISTINCT FROM b.sessions_24h
      AND round_even(a.purchase_value_24h, 2) IS NOT DISTINCT FROM round_even(b.purchase_value_24h, 2)
      AND round_even(a.click_to_impression_ratio_24h, 4) IS NOT DISTINCT FROM round_even(b.click_to_impression_ratio_24h, 4)
      AND a.dominant_category IS NOT DISTINCT FROM b.dominant_category
      AND round_even(a.dominant_category_share, 4) IS NOT DISTINCT FROM round_even(b.dominant_category_share, 4))) AS is_mismatch
FROM stored a LEFT JOIN backfill b ON a.entity_id = b.entity_id AND a.as_of_ts = b.as_of_ts
