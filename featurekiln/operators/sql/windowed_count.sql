-- Clicks in 1 h and 24 h and page views in 24 h, per entity.
WITH cur AS (SELECT * FROM raw_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq DESC) = 1),
t AS (SELECT max(event_ts) AS T FROM cur),
ev AS (
  SELECT cur.*, t.T,
    coalesce(event_ts >= T - INTERVAL 1 HOUR, false) AS in1,
    coalesce(event_ts >= T - INTERVAL 24 HOUR, false) AS in24
  FROM cur, t WHERE entity_id IS NOT NULL)
SELECT entity_id,
  count(*) FILTER (WHERE in1 AND event_type = 'click') AS clicks_1h,
  count(*) FILTER (WHERE in24 AND event_type = 'click') AS clicks_24h,
  count(*) FILTER (WHERE in24 AND event_type = 'page_view') AS page_views_24h
FROM ev GROUP BY entity_id
