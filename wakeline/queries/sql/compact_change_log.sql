SELECT id, username, level, score, first_value(created_at) OVER timeline AS created_at, updated_at,
       cdc_operation, cdc_timestamp, first_value(event_id) OVER timeline AS first_event_id,
       event_id AS last_event_id
FROM ({deliveries})
WINDOW timeline AS (PARTITION BY id ORDER BY position)
QUALIFY lead(id) OVER timeline IS NULL
