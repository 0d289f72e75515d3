WITH records AS ({deliveries})
SELECT id, newest.event_id AS right_event_id, kept.event_id AS kept_event_id,
       CASE WHEN newest.cdc_operation = 'delete' AND kept.cdc_operation <> 'delete' THEN 'resurrected'
            WHEN newest.cdc_operation <> 'delete' AND kept.cdc_operation = 'delete' THEN 'wrongly_deleted'
            WHEN (newest.username, newest.level, newest.score) <> (kept.username, kept.level, kept.score)
                THEN 'stale_values'
            ELSE 'harmless' END AS effect,
       (epoch_us(newest.cdc_timestamp) - epoch_us(kept.cdc_timestamp)) // 1000000 AS behind_seconds
FROM (FROM records QUALIFY position = max(position) OVER (PARTITION BY id)) newest
JOIN (FROM records QUALIFY arrival = max(arrival) OVER (PARTITION BY id)) kept USING (id)
WHERE newest.event_id <> kept.event_id
