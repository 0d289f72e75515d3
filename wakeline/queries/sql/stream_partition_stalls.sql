SELECT partition_id, received_at AS silent_from,
       lead(received_at) OVER (PARTITION BY partition_id ORDER BY received_at) AS silent_until
FROM (SELECT DISTINCT partition_id, received_at FROM staged_records)
QUALIFY coalesce(silent_until, max(received_at) OVER ()) > received_at + INTERVAL 30 MINUTE
