-- Any-purchase flag and summed price of each entity over all history.
WITH cur AS (SELECT * FROM raw_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq DESC) = 1), labels AS (
  SELECT entity_id, max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END)::BIGINT AS purchased_24h,
    round(coalesce(sum(coalesce(TRY_CAST(price AS DECIMAL(28,6)), 0)), 0), 2)::DOUBLE AS purchase_value_24h_label
  FROM cur WHERE entity_id IS NOT NULL GROUP BY entity_id)
SELECT * FROM labels
