WITH counts AS (
    SELECT time_bucket(INTERVAL 5 SECOND, started_at) + to_seconds(5 * ahead) AS tick, le, lower, upper,
           count(*) FILTER (latency_us <= round(upper * 1e6)) AS cumulative
    FROM (SELECT DISTINCT * FROM batch_writes WHERE error_code IS NULL), range(1, 61) ticks(ahead), ({buckets})
    GROUP BY ALL
)
FROM ({bucket_p99})
