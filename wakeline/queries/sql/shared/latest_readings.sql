SELECT job, instance, metric, tick, arg_max(reading, scraped_at) AS reading
FROM ({windowed_samples})
WHERE le = ''
GROUP BY ALL
