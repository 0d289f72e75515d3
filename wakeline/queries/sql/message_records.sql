SELECT partition_id, msg_offset, event_id, id, username, level, score, created_at, updated_at,
       cdc_operation, cdc_timestamp, ordinal
FROM ({topic_records})
