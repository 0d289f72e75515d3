WITH sums AS (
    SELECT tick, le, sum(CASE WHEN reading < earlier THEN reading ELSE reading - earlier END) AS increase
    FROM (
        SELECT *, lag(reading) OVER (PARTITION BY job, instance, le, tick ORDER BY scraped_at) AS earlier
        FROM ({windowed_samples})
        WHERE metric = 'apply_upsert_latency_seconds_bucket'
    )
    GROUP BY ALL
),
counts AS (
    SELECT *, max(coalesce(increase, 0)) OVER (PARTITION BY tick ORDER BY upper) AS cumulative
    FROM (FROM (SELECT DISTINCT tick FROM sums), ({buckets})) LEFT JOIN sums USING (tick, le)
)
FROM ({bucket_p99})
