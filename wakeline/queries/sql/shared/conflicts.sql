-- Pairs of batches that overlap in time and share a player.
WITH locks AS (
    SELECT DISTINCT id, batch_id, epoch_us(started_at) AS since, epoch_us(started_at) + latency_us AS until,
           error_code IS NOT NULL AS failed
    FROM staged_records JOIN batch_writes USING (batch_id)
    WHERE latency_us > 0
)
SELECT a.batch_id AS batch_a, b.batch_id AS batch_b, count(*) AS shared_ids,
       least(a.until, b.until) - greatest(a.since, b.since) AS overlap_us,
       a.failed OR b.failed AS any_failed
FROM locks a
JOIN locks b ON a.id = b.id AND a.batch_id < b.batch_id AND a.since < b.until AND b.since < a.until
GROUP BY ALL
