WITH messages AS (
    SELECT partition_id, msg_offset, count(written_at) > 0 AS written FROM ({write_attempts}) GROUP BY ALL
)
SELECT partition_id, count(*) AS messages, count(*) FILTER (NOT written) AS unwritten,
       min(msg_offset) FILTER (NOT written) AS first_unwritten,
       max(msg_offset) FILTER (all_written_so_far) AS safe_offset,
       max(msg_offset) FILTER (written) AS last_written
FROM (SELECT *, bool_and(written) OVER (PARTITION BY partition_id ORDER BY msg_offset) AS all_written_so_far
      FROM messages)
GROUP BY partition_id
