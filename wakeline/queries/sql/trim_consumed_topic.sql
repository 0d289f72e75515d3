WITH judged AS (
    SELECT m.*, coalesce(octet_length(msg_value), 0) AS bytes,
           (SELECT count(*) FROM ({latest_commits}) c WHERE c.partition_id = m.partition_id AND c.msg_offset >= m.msg_offset)
               < (SELECT count(DISTINCT consumer_group) FROM offset_commits) AS unread
    FROM (SELECT DISTINCT * FROM topic_messages) m
),
placed AS (
    SELECT *, min(msg_offset) FILTER (unread OR published_at >= TIMESTAMP '2025-03-13 12:00:00')
                  OVER (PARTITION BY partition_id) AS start_offset
    FROM judged
)
SELECT partition_id, count(*) FILTER ((msg_offset >= start_offset) IS NOT TRUE) AS removed_messages,
       coalesce(sum(bytes) FILTER ((msg_offset >= start_offset) IS NOT TRUE), 0)::BIGINT AS removed_bytes,
       count(*) FILTER (msg_offset >= start_offset) AS kept_messages, start_offset,
       max(if(unread, 'consumer', 'age')) FILTER (msg_offset = start_offset) AS held_by
FROM placed
GROUP BY partition_id, start_offset
