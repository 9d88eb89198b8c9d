-- Lookups answered online first, then from the latest offline snapshot.
WITH latest AS (SELECT * FROM offline_features QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY as_of_ts DESC, feature_version DESC, last_active_ts DESC, write_seq DESC) = 1), onl AS (
  SELECT substr(key, 10) AS entity_id, CASE WHEN json_type(TRY_CAST(value AS JSON)) = 'OBJECT' THEN TRY_CAST(value AS JSON) END AS j
  FROM online_features WHERE starts_with(key, 'features:')),
online AS (
  SELECT entity_id,
    timezone('UTC', TRY_CAST(j->>'as_of_ts' AS TIMESTAMPTZ)) AS as_of_ts,
    j->>'feature_version' AS feature_version,
    TRY_CAST(j->>'clicks_1h' AS BIGINT) AS clicks_1h,
    TRY_CAST(j->>'sessions_24h' AS BIGINT) AS sessions_24h,
    TRY_CAST(j->>'purchase_value_24h' AS DOUBLE) AS purchase_value_24h,
    timezone('UTC', TRY_CAST(j->>'last_active_ts' AS TIMESTAMPTZ)) AS last_active_ts,
    TRY_CAST(j->>'click_to_impression_ratio_24h' AS DOUBLE) AS click_to_impression_ratio_24h,
    j->>'dominant_category' AS dominant_category,
    TRY_CAST(j->>'dominant_category_share' AS DOUBLE) AS dominant_category_share
  FROM onl)
SELECT q.request_id, q.entity_id,
  CASE WHEN o.entity_id IS NOT NULL THEN 'online' WHEN l.entity_id IS NOT NULL THEN 'offline' ELSE 'missing' END AS source,
  CASE WHEN o.entity_id IS NOT NULL THEN o.as_of_ts ELSE timezone('UTC', l.as_of_ts) END AS as_of_ts,
  CASE WHEN o.entity_id IS NOT NULL THEN o.feature_version ELSE l.feature_version END AS feature_version,
  CASE WHEN o.entity_id IS NOT NULL THEN o.clicks_1h ELSE l.clicks_1h END AS clicks_1h,
  CASE WHEN o.entity_id IS NOT NULL THEN o.sessions_24h ELSE l.sessions_24h END AS sessions_24h,
  CASE WHEN o.entity_id IS NOT NULL THEN o.purchase_value_24h ELSE l.purchase_value_24h END AS purchase_value_24h,
  CASE WHEN o.entity_id IS NOT NULL THEN o.last_active_ts ELSE timezone('UTC', l.last_active_ts) END AS last_active_ts,
  CASE WHEN o.entity_id IS NOT NULL THEN o.click_to_impression_ratio_24h ELSE l.click_to_impression_ratio_24h END AS click_to_impression_ratio_24h,
  CASE WHEN o.entity_id IS NOT NULL THEN o.dominant_category ELSE l.dominant_category END AS dominant_category,
  CASE WHEN o.entity_id IS NOT NULL THEN o.dominant_category_share ELSE l.dominant_category_share END AS dominant_category_share
FROM lookup_requests q
LEFT JOIN online o ON o.entity_id = q.entity_id
LEFT JOIN latest l ON l.entity_id = q.entity_id
