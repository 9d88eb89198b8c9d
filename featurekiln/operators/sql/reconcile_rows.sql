-- Latest offline snapshot of every entity against its online value.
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
SELECT a.entity_id, b.entity_id IS NOT NULL AS online_found,
  (b.entity_id IS NOT NULL AND NOT (a.clicks_1h IS NOT DISTINCT FROM b.clicks_1h
      AND a.sessions_24h IS NOT DISTINCT FROM b.sessions_24h
      AND round_even(a.purchase_value_24h, 2) IS NOT DISTINCT FROM round_even(b.purchase_value_24h, 2)
      AND round_even(a.click_to_impression_ratio_24h, 4) IS NOT DISTINCT FROM round_even(b.click_to_impression_ratio_24h, 4)
      AND a.dominant_category IS NOT DISTINCT FROM b.dominant_category
      AND round_even(a.dominant_category_share, 4) IS NOT DISTINCT FROM round_even(b.dominant_category_share, 4))) AS is_mismatch
FROM latest a LEFT JOIN online b USING (entity_id)
