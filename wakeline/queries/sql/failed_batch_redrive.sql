SELECT id, event_id, delivery_id, cdc_operation,
       CASE WHEN batch_id IS NULL THEN 'unflushed' WHEN is_logged THEN 'failed' ELSE 'unlogged' END AS cause,
       position = max(position) OVER (PARTITION BY id) AS redrive
FROM ({write_attempts})
WINDOW same_event AS (PARTITION BY id, event_id)
QUALIFY count(written_at) OVER same_event = 0 AND position = max(position) OVER same_event
