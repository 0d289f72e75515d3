-- The records of the valid topic messages; `position` numbers them in event order.
SELECT *, row_number() OVER (ORDER BY cdc_timestamp, ordinal, event_id, partition_id, msg_offset) AS position
FROM ({validated_messages})
WHERE route = 'valid'
