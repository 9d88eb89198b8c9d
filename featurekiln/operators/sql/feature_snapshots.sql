-- v1 snapshot of every entity at the latest event time.
WITH cur AS (SELECT * FROM raw_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq DESC) = 1),
t AS (SELECT max(event_ts) AS T FROM cur),
ev AS (
  SELECT cur.*, t.T,
    coalesce(event_ts >= T - INTERVAL 1 HOUR, false) AS in1,
    coalesce(event_ts >= T - INTERVAL 24 HOUR, false) AS in24
  FROM cur, t WHERE entity_id IS NOT NULL),
main AS (
  SELECT entity_id, any_value(T) AS as_of_ts,
    count(*) FILTER (WHERE in1 AND event_type = 'click') AS clicks_1h,
    count(*) FILTER (WHERE in24 AND event_type = 'click') AS clicks_24h,
    count(*) FILTER (WHERE in24 AND event_type = 'page_view') AS pv,
    count(DISTINCT CASE WHEN in24 THEN session_id END) AS sessions_24h,
    round_even(coalesce(sum(CASE WHEN in24 AND event_type = 'purchase' THEN coalesce(TRY_CAST(price AS DECIMAL(28,6)), 0) END), 0), 2)::DOUBLE AS purchase_value_24h,
    max(event_ts) AS last_active_ts
  FROM ev GROUP BY entity_id),
cats AS (SELECT entity_id, category, count(*) AS n, min(event_ts) AS first_ts FROM ev WHERE in24 AND category IS NOT NULL GROUP BY 1, 2),
dom AS (SELECT entity_id, arg_min(category, (-n, first_ts, category)) AS dominant_category, max(n) AS top, sum(n) AS total FROM cats GROUP BY 1)
SELECT m.entity_id, timezone('UTC', m.as_of_ts) AS as_of_ts, 'v1' AS feature_version, clicks_1h::BIGINT AS clicks_1h,
  sessions_24h::BIGINT AS sessions_24h, purchase_value_24h, timezone('UTC', last_active_ts) AS last_active_ts,
  CASE WHEN pv = 0 THEN 0.0 ELSE round_even(clicks_24h::DECIMAL(18,0) / pv::DECIMAL(18,0), 4)::DOUBLE END AS click_to_impression_ratio_24h,
  d.dominant_category,
  coalesce(round_even(d.top::DECIMAL(18,0) / d.total::DECIMAL(18,0), 4)::DOUBLE, 0.0) AS dominant_category_share
FROM main m LEFT JOIN dom d USING (entity_id)
