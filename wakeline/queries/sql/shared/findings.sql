-- Every id in the source or the target, with its finding; that is null where they agree.
SELECT coalesce(s.id, t.id) AS id,
       concat_ws(',',
           CASE WHEN s.username IS DISTINCT FROM t.username THEN 'username' END,
           CASE WHEN s.level IS DISTINCT FROM t.level THEN 'level' END,
           CASE WHEN s.score IS DISTINCT FROM t.score THEN 'score' END,
           CASE WHEN s.updated_at IS DISTINCT FROM t.updated_at THEN 'updated_at' END
       ) AS differing,
       s.id IS NOT NULL AS in_source,
       t.id IS NOT NULL AND t.cdc_operation IS DISTINCT FROM 'delete' AS in_target,
       CASE WHEN t.id IS NULL THEN 'missing'
            WHEN in_source AND NOT in_target THEN 'wrongly_deleted'
            WHEN in_target AND NOT in_source THEN 'extra'
            WHEN in_source AND differing <> '' THEN 'differs' END AS finding
FROM ({source_rows}) s
FULL JOIN players t ON s.id = t.id
