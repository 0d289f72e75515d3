SELECT delivery_id, id, event_id, newest.event_id AS newer_event_id,
       (epoch_us(newest.cdc_timestamp) - epoch_us(cdc_timestamp)) // 1000000 AS behind_seconds
FROM (
    SELECT *, max(struct_pack(cdc_timestamp, ordinal, event_id)) OVER (PARTITION BY id ORDER BY arrival) AS newest
    FROM ({deliveries})
)
WHERE newest > struct_pack(cdc_timestamp, ordinal, event_id)
