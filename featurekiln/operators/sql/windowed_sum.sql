-- Purchase value in 24 h, per entity.
WITH cur AS (SELECT * FROM raw_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq DESC) = 1),
t AS (SELECT max(event_ts) AS T FROM cur),
ev AS (
  SELECT cur.*, t.T,
    coalesce(event_ts >= T - INTERVAL 1 HOUR, false) AS in1,
    coalesce(event_ts >= T - INTERVAL 24 HOUR, false) AS in24
  FROM cur, t WHERE entity_id IS NOT NULL)
SELECT entity_id,
  round_even(coalesce(sum(CASE WHEN in24 AND event_type = 'purchase' THEN coalesce(TRY_CAST(price AS DECIMAL(28,6)), 0) END), 0), 2)::DOUBLE AS purchase_value_24h
FROM ev GROUP BY entity_id
