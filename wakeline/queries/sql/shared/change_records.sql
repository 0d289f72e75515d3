-- The records that the change events give once published and validated, numbered in event order.
SELECT *, row_number() OVER (ORDER BY cdc_timestamp, ordinal, event_id) AS position
FROM ({validated_changes})
WHERE route = 'valid'
