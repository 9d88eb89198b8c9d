-- Dominant 24 h category and its share, per entity.
WITH cur AS (SELECT * FROM raw_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq DESC) = 1),
t AS (SELECT max(event_ts) AS T FROM cur),
ev AS (
  SELECT cur.*, t.T,
    coalesce(event_ts >= T - INTERVAL 1 HOUR, false) AS in1,
    coalesce(event_ts >= T - INTERVAL 24 HOUR, false) AS in24
  FROM cur, t WHERE entity_id IS NOT NULL),
cats AS (SELECT entity_id, category, count(*) AS n, min(event_ts) AS first_ts FROM ev WHERE in24 AND category IS NOT NULL GROUP BY 1, 2),
dom AS (SELECT entity_id, arg_min(category, (-n, first_ts, category)) AS dominant_category, max(n) AS top, sum(n) AS total FROM cats GROUP BY 1)
SELECT e.entity_id, d.dominant_category,
  coalesce(round_even(d.top::DECIMAL(18,0) / d.total::DECIMAL(18,0), 4)::DOUBLE, 0.0) AS dominant_category_share
FROM (SELECT DISTINCT entity_id FROM ev) e LEFT JOIN dom d USING (entity_id)
