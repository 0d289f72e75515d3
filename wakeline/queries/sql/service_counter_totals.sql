WITH calls AS (
    FROM capture_attempts QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY attempt_no DESC) = 1
),
batches AS (SELECT DISTINCT * FROM batch_writes),
counted(counter_name, moment) AS (
    SELECT unnest(['token_saves', 'events_captured']), attempted_at
    FROM calls WHERE call_type = 'save_token' AND error_code IS NULL
    UNION ALL SELECT 'publish_errors', attempted_at FROM calls WHERE call_type = 'publish' AND error_code IS NOT NULL
    UNION ALL SELECT 'messages_consumed', received_at FROM ({deliveries})
    UNION ALL SELECT if(error_code IS NULL, 'batch_writes', 'write_errors'), started_at FROM batches
    UNION ALL SELECT 'latency_observations', started_at FROM batches WHERE error_code IS NULL AND latency_us IS NOT NULL
)
SELECT counter_name, moment::DATE AS counter_day, count(*) AS increase,
       (sum(count(*)) OVER (PARTITION BY counter_name ORDER BY counter_day))::BIGINT AS running_total
FROM counted
GROUP BY counter_name, counter_day
