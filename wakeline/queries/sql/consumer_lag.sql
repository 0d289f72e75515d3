WITH pairs AS (FROM (SELECT DISTINCT * FROM topic_messages), (SELECT DISTINCT consumer_group FROM offset_commits)),
marked AS (
    SELECT pairs.*, c.msg_offset AS committed_offset, coalesce(pairs.msg_offset > c.msg_offset, true) AS waits
    FROM pairs LEFT JOIN ({latest_commits}) c USING (consumer_group, partition_id)
)
SELECT consumer_group, partition_id, committed_offset, max(msg_offset) AS end_offset,
       count(*) FILTER (waits) AS lag_messages,
       coalesce(sum(octet_length(msg_value)) FILTER (waits), 0)::BIGINT AS lag_bytes,
       min(published_at) FILTER (waits) AS oldest_waiting_at
FROM marked
GROUP BY ALL
