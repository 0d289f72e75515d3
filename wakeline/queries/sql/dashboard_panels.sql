WITH rates AS ({counter_rates}), readings AS ({latest_readings})
SELECT panel, job, instance, tick, rate * factor AS panel_value
FROM rates
JOIN (VALUES ('capture_events_total', 'capture_rate', 1), ('apply_messages_consumed_total', 'consume_rate', 1),
             ('apply_batch_writes_total', 'batch_write_rate', 1), ('process_cpu_seconds_total', 'cpu_percent', 100))
    panels(metric, panel, factor) USING (metric)
UNION ALL
SELECT if(metric = 'process_tasks', 'tasks', 'memory_bytes'), job, instance, tick, reading
FROM readings WHERE metric IN ('process_resident_memory_bytes', 'process_tasks')
UNION ALL
SELECT if(metric = 'apply_write_errors_total', 'write_errors', 'publish_errors'), '', '', tick, sum(reading)
FROM readings WHERE metric IN ('capture_publish_errors_total', 'apply_write_errors_total')
GROUP BY metric, tick
UNION ALL
SELECT 'latency_p99', '', '', tick, p99_seconds FROM ({scraped_p99})
