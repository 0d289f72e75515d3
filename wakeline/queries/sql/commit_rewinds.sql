SELECT DISTINCT consumer_group, partition_id, committed_at, msg_offset,
       max(msg_offset) OVER (PARTITION BY consumer_group, partition_id ORDER BY committed_at, msg_offset)
           AS furthest_offset
FROM offset_commits
QUALIFY furthest_offset > msg_offset
