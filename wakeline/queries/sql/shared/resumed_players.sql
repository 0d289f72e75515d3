-- The players table after the valid messages beyond the apply group's commits.
WITH committed AS (FROM ({latest_commits}) WHERE consumer_group = 'apply'),
records AS (
    FROM ({topic_records}) record
    WHERE NOT EXISTS (FROM committed WHERE partition_id = record.partition_id AND msg_offset >= record.msg_offset)
)
FROM ({upserted})
