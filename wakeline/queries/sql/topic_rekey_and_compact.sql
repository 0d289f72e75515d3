SELECT id AS msg_key, partition_id AS source_partition_id, msg_offset AS source_offset, event_id, cdc_operation,
       sha256(msg_value) AS payload_sha256, count(*) OVER (PARTITION BY id) - 1 AS superseded
FROM ({topic_records})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY position DESC) = 1
