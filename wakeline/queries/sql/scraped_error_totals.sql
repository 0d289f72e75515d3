SELECT metric, tick, count(*) AS instances, sum(reading) AS total
FROM ({latest_readings})
WHERE metric IN ('capture_publish_errors_total', 'apply_write_errors_total')
GROUP BY ALL
