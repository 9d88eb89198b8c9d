-- The latest value of every key of the online store.
SELECT key, value
FROM (SELECT key, value, -1 AS write_seq FROM online_features UNION ALL SELECT key, value, write_seq FROM online_writes)
QUALIFY row_number() OVER (PARTITION BY key ORDER BY write_seq DESC) = 1
