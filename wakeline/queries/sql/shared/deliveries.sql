-- The distinct staged records, numbered in event order (`position`) and in arrival order (`arrival`).
SELECT *,
       row_number() OVER (ORDER BY cdc_timestamp, ordinal, event_id, delivery_id) AS position,
       row_number() OVER (ORDER BY received_at, delivery_id) AS arrival
FROM (SELECT DISTINCT * FROM staged_records)
