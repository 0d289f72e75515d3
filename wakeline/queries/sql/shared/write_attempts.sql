-- Each delivery with the end of its batch if that succeeded, and whether the batch was logged.
SELECT delivery.*,
       batch.batch_id IS NOT NULL AS is_logged,
       CASE WHEN error_code IS NULL THEN started_at + to_microseconds(coalesce(latency_us, 0)) END AS written_at
FROM ({deliveries}) delivery
LEFT JOIN (SELECT DISTINCT * FROM batch_writes) batch ON batch.batch_id = delivery.batch_id
