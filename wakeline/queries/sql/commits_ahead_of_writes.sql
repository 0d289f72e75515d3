SELECT m.partition_id, m.msg_offset, min(committed_at) AS covered_at, m.written_at
FROM (SELECT partition_id, msg_offset, min(written_at) AS written_at FROM ({write_attempts}) GROUP BY ALL) m
JOIN offset_commits c ON c.consumer_group = 'apply' AND c.partition_id = m.partition_id AND c.msg_offset >= m.msg_offset
GROUP BY ALL
HAVING m.written_at IS NULL OR m.written_at > covered_at
