SELECT started_at::DATE AS write_day, if(size >= 100, 'copy', 'insert') AS protocol,
       count(*) AS batches, sum(size)::BIGINT AS records,
       quantile_cont(latency_us / 1e6, 0.5) AS p50_seconds, quantile_cont(latency_us / 1e6, 0.9) AS p90_seconds,
       quantile_cont(latency_us / 1e6, 0.99) AS p99_seconds, max(latency_us) / 1e6 AS max_seconds
FROM (SELECT DISTINCT * FROM batch_writes WHERE error_code IS NULL AND latency_us IS NOT NULL)
JOIN (SELECT batch_id, count(DISTINCT delivery_id) AS size FROM staged_records GROUP BY batch_id) USING (batch_id)
GROUP BY ALL
