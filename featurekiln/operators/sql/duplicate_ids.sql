-- Surplus arrivals per event id.
SELECT coalesce(sum(n - 1), 0)::BIGINT AS duplicate_event_id_count
FROM (SELECT event_id, count(DISTINCT ingest_seq) AS n FROM raw_events GROUP BY event_id) WHERE n > 1
