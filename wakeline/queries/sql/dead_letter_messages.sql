SELECT partition_id, msg_offset, reason, published_at,
       octet_length(msg_value) AS payload_bytes, sha256(msg_value) AS payload_sha256
FROM ({validated_messages})
WHERE route = 'dead'
