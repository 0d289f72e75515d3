SELECT id, username, level, score,
       strftime(coalesce(first_value(created_at) OVER published, TIMESTAMP '0001-01-01'), '%Y-%m-%dT%H:%M:%S.%fZ')
           AS created_at,
       strftime(coalesce(updated_at, TIMESTAMP '0001-01-01'), '%Y-%m-%dT%H:%M:%S.%fZ') AS updated_at,
       cdc_operation, cdc_timestamp
FROM ({validated_messages})
WHERE route <> 'dead'
WINDOW published AS (PARTITION BY id ORDER BY published_at, partition_id, msg_offset)
QUALIFY lead(id) OVER published IS NULL
