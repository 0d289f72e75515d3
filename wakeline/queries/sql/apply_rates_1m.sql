WITH activity AS (
    SELECT DISTINCT received_at AS moment, delivery_id, NULL AS batch_id FROM staged_records
    UNION ALL
    SELECT DISTINCT started_at, NULL, batch_id FROM batch_writes WHERE error_code IS NULL
)
SELECT time_bucket(INTERVAL 5 SECOND, moment) + to_seconds(5 * ahead) AS tick,
       count(delivery_id) AS consumed, count(batch_id) AS batches,
       consumed / 60 AS consume_rate, batches / 60 AS batch_rate
FROM activity, range(1, 13) ticks(ahead)
GROUP BY tick
