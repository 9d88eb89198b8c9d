-- Summary of the exported training set.
WITH cur AS (SELECT * FROM raw_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq DESC) = 1), labels AS (
  SELECT entity_id, max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END)::BIGINT AS purchased_24h,
    round(coalesce(sum(coalesce(TRY_CAST(price AS DECIMAL(28,6)), 0)), 0), 2)::DOUBLE AS purchase_value_24h_label
  FROM cur WHERE entity_id IS NOT NULL GROUP BY entity_id), latest AS (SELECT * FROM offline_features QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY as_of_ts DESC, feature_version DESC, last_active_ts DESC, write_seq DESC) = 1), training AS (
  SELECT l.entity_id, timezone('UTC', l.as_of_ts) AS as_of_ts, l.feature_version, l.clicks_1h, l.sessions_24h, l.purchase_value_24h,
    l.click_to_impression_ratio_24h, l.dominant_category, l.dominant_category_share,
    coalesce(b.purchased_24h, 0)::BIGINT AS purchased_24h, coalesce(b.purchase_value_24h_label, 0.0) AS purchase_value_24h_label
  FROM latest l LEFT JOIN labels b USING (entity_id))
SELECT count(*) AS rows, coalesce(sum(purchased_24h), 0)::BIGINT AS positive_labels,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(sum(purchased_24h)::DECIMAL(20,0) / count(*)::DECIMAL(20,0), 4)::DOUBLE END AS label_rate,
  max(as_of_ts) AS as_of_ts
FROM training
