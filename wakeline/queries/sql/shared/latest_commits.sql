SELECT * FROM offset_commits
QUALIFY row_number() OVER (PARTITION BY consumer_group, partition_id ORDER BY committed_at DESC, msg_offset DESC) = 1
