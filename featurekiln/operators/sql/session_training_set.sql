-- Each session with its outcome and the features stored before it began.
WITH current AS (SELECT * FROM raw_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq DESC) = 1),
sessions AS (
  SELECT entity_id, session_id, min(event_ts) AS start_ts,
         max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END)::BIGINT AS purchased,
         coalesce(round(sum(CASE WHEN event_type = 'purchase' AND NOT isnan(price) THEN price::DECIMAL(38, 6) END), 2), 0)::DOUBLE AS purchase_value
  FROM current WHERE entity_id IS NOT NULL AND session_id IS NOT NULL GROUP BY ALL)
SELECT s.entity_id, s.session_id, timezone('UTC', s.start_ts) AS session_start_ts, timezone('UTC', o.as_of_ts) AS as_of_ts,
       o.feature_version, o.clicks_1h, o.sessions_24h, o.purchase_value_24h, timezone('UTC', o.last_active_ts) AS last_active_ts,
       o.click_to_impression_ratio_24h, o.dominant_category, o.dominant_category_share, s.purchased, s.purchase_value
FROM sessions s LEFT JOIN offline_features o ON o.entity_id = s.entity_id AND o.as_of_ts < s.start_ts
QUALIFY row_number() OVER (PARTITION BY s.entity_id, s.session_id
  ORDER BY o.as_of_ts DESC NULLS LAST, o.feature_version DESC, o.last_active_ts DESC, o.write_seq DESC) = 1
