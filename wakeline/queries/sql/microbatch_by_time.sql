SELECT worker_id, time_bucket(INTERVAL 500 MILLISECOND, received_at) + INTERVAL 500 MILLISECOND AS flush_at,
       count(*) AS records, count(DISTINCT id) AS ids,
       epoch_us(flush_at) - epoch_us(min(received_at)) AS longest_wait_us
FROM ({deliveries})
GROUP BY worker_id, flush_at
