-- Each finite sample once for every tick in the five minutes from its scrape on.
SELECT *,
       time_bucket(INTERVAL 5 SECOND, scraped_at - INTERVAL 1 MICROSECOND) + to_seconds(5 * ahead) AS tick
FROM (SELECT DISTINCT * FROM metric_samples WHERE isfinite(reading)), range(1, 61) ticks(ahead)
