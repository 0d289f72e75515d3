WITH partitions AS (
    SELECT partition_id, c.msg_offset AS committed, max(m.msg_offset) AS end_offset,
           count(DISTINCT m.msg_offset) FILTER ((m.msg_offset <= c.msg_offset) IS NOT TRUE) AS waiting
    FROM topic_messages m
    LEFT JOIN (FROM ({latest_commits}) WHERE consumer_group = 'apply') c USING (partition_id)
    GROUP BY ALL
),
faults(run_no, outcome) AS (VALUES (1, 'interrupted'), (2, 'deadline_exceeded'))
SELECT run_no, partition_id, if(sum(waiting) OVER () > 0, outcome, 'drained') AS outcome, committed AS committed_offset,
       waiting, 0::BIGINT AS changed_players
FROM partitions, faults
UNION ALL
SELECT 3, partition_id, 'drained', greatest(committed, end_offset), 0,
       (SELECT count(*) FROM (FROM ({resumed_players}) EXCEPT FROM players))
FROM partitions
