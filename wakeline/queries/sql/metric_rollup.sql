SELECT job, instance, metric, le, time_bucket(INTERVAL 5 MINUTE, scraped_at) AS period_start, count(*) AS samples,
       min(reading) AS min_reading, max(reading) AS max_reading, avg(reading) AS mean_reading,
       arg_max(reading, scraped_at) AS last_reading,
       sum(CASE WHEN earlier IS NULL THEN 0 WHEN reading < earlier THEN reading ELSE reading - earlier END)
           FILTER (regexp_matches(metric, '_(total|bucket|sum|count)$')) AS increase
FROM (
    SELECT *, lag(reading) OVER (PARTITION BY job, instance, metric, le ORDER BY scraped_at) AS earlier
    FROM (SELECT DISTINCT * FROM metric_samples WHERE isfinite(reading))
)
GROUP BY ALL
