SELECT partition_id, msg_offset, route, reason FROM ({validated_messages})
