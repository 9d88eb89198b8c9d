-- Online feature values as typed columns.
WITH onl AS (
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
SELECT * FROM online
