-- Size of the offline history.
SELECT count(*) AS total_feature_snapshots, count(DISTINCT entity_id) AS distinct_entities,
  timezone('UTC', max(as_of_ts)) AS latest_as_of_ts,
  count(*) FILTER (WHERE as_of_ts = (SELECT max(as_of_ts) FROM offline_features)) AS latest_snapshot_entities
FROM offline_features
