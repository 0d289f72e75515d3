SELECT job, instance, metric, tick, count(*) AS samples,
       sum(CASE WHEN reading < earlier THEN reading ELSE reading - earlier END) AS increase,
       increase / ((epoch_us(max(scraped_at)) - epoch_us(min(scraped_at))) / 1e6) AS rate
FROM (
    SELECT *, lag(reading) OVER (PARTITION BY job, instance, metric, tick ORDER BY scraped_at) AS earlier
    FROM ({windowed_samples})
    WHERE le = '' AND ends_with(metric, '_total') AND scraped_at > tick - INTERVAL 60 SECOND
)
GROUP BY job, instance, metric, tick
HAVING samples >= 2
