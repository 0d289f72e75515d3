SELECT le, count(*) FILTER (latency_us <= round(upper * 1e6)) AS cumulative_count,
       count(latency_us) AS total_count, coalesce(sum(latency_us), 0) / 1e6 AS total_seconds
FROM ({buckets})
LEFT JOIN (SELECT DISTINCT * FROM batch_writes WHERE error_code IS NULL) ON true
GROUP BY le
