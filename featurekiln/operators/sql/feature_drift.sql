-- Gap between the distributions of each feature in consecutive runs.
WITH compacted AS (
  SELECT * FROM offline_features
  QUALIFY row_number() OVER (PARTITION BY entity_id, as_of_ts, feature_version ORDER BY last_active_ts DESC, write_seq DESC) = 1),
runs AS (
  SELECT feature_version, as_of_ts, n, lag(as_of_ts) OVER w AS previous_ts, lag(n) OVER w AS previous_n
  FROM (SELECT feature_version, as_of_ts, count(*) AS n FROM compacted GROUP BY ALL)
  WINDOW w AS (PARTITION BY feature_version ORDER BY as_of_ts)),
long AS (
  SELECT feature_version, as_of_ts, unnest(['clicks_1h', 'sessions_24h', 'purchase_value_24h', 'click_to_impression_ratio_24h', 'dominant_category_share']) AS feature,
         unnest([clicks_1h::DOUBLE, sessions_24h::DOUBLE, purchase_value_24h, click_to_impression_ratio_24h, dominant_category_share]) AS number, NULL AS category
  FROM compacted
  UNION ALL SELECT feature_version, as_of_ts, 'dominant_category', NULL, dominant_category FROM compacted),
gaps AS (
  SELECT r.feature_version, r.as_of_ts, l.feature, l.number, l.category,
         count(*) FILTER (l.as_of_ts = r.as_of_ts) / any_value(r.n) - count(*) FILTER (l.as_of_ts = r.previous_ts) / any_value(r.previous_n) AS gap
  FROM runs r JOIN long l ON l.feature_version = r.feature_version AND l.as_of_ts IN (r.as_of_ts, r.previous_ts)
  WHERE r.previous_ts IS NOT NULL GROUP BY ALL),
drifts AS (
  SELECT feature_version, as_of_ts, feature, max(abs(total)) AS drift
  FROM (SELECT *, sum(gap) OVER (PARTITION BY feature_version, as_of_ts, feature ORDER BY number) AS total FROM gaps WHERE feature <> 'dominant_category')
  GROUP BY ALL
  UNION ALL SELECT feature_version, as_of_ts, feature, sum(abs(gap)) / 2 FROM gaps WHERE feature = 'dominant_category' GROUP BY ALL)
SELECT feature_version, timezone('UTC', as_of_ts) AS as_of_ts, feature, timezone('UTC', previous_ts) AS previous_as_of_ts,
       n AS entities, previous_n AS previous_entities, drift
FROM drifts JOIN runs USING (feature_version, as_of_ts)
