SELECT partition_id, msg_offset, event_id, cdc_operation AS operation_type,
       CASE WHEN json_type(envelope, '/namespace/database') = 'VARCHAR'
            THEN envelope ->> '/namespace/database' ELSE '' END AS ns_database,
       CASE WHEN json_type(envelope, '/namespace/collection') = 'VARCHAR'
            THEN envelope ->> '/namespace/collection' ELSE '' END AS ns_collection,
       cdc_timestamp
FROM ({validated_messages})
WHERE route = 'control'
