SELECT partition_id, lag(msg_offset) OVER log + 1 AS gap_start, msg_offset - 1 AS gap_end,
       msg_offset - lag(msg_offset) OVER log - 1 AS missing,
       lag(published_at) OVER log AS published_before, published_at AS published_after
FROM topic_messages
WINDOW log AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY missing > 0
