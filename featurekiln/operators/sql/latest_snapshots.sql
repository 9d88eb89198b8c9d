-- Newest stored snapshot of each entity.
WITH latest AS (SELECT * FROM offline_features QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY as_of_ts DESC, feature_version DESC, last_active_ts DESC, write_seq DESC) = 1)
SELECT entity_id, timezone('UTC', as_of_ts) AS as_of_ts, feature_version, clicks_1h, sessions_24h, purchase_value_24h, timezone('UTC', last_active_ts) AS last_active_ts, click_to_impression_ratio_24h, dominant_category, dominant_category_share FROM latest
