-- The distinct topic messages, validated.
WITH incoming AS (SELECT *, try(decode(msg_value)) AS text FROM (SELECT DISTINCT * FROM topic_messages))
FROM ({validation})
