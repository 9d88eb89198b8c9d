-- Clicks per page view in 24 h, per entity.
WITH cur AS (SELECT * FROM raw_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq DESC) = 1),
t AS (SELECT max(event_ts) AS T FROM cur),
ev AS (
  SELECT cur.*, t.T,
    coalesce(event_ts >= T - INTERVAL 1 HOUR, false) AS in1,
    coalesce(event_ts >= T - INTERVAL 24 HOUR, false) AS in24
  FROM cur, t WHERE entity_id IS NOT NULL),
c AS (SELECT entity_id,
  count(*) FILTER (WHERE in24 AND event_type = 'click') AS clicks,
  count(*) FILTER (WHERE in24 AND event_type = 'page_view') AS pv
  FROM ev GROUP BY entity_id)
SELECT entity_id,
  CASE WHEN pv = 0 THEN 0.0 ELSE round_even(clicks::DECIMAL(18,0) / pv::DECIMAL(18,0), 4)::DOUBLE END AS click_to_impression_ratio_24h
FROM c
