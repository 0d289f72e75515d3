WITH findings AS (FROM ({findings}) WHERE finding IS NOT NULL)
FROM players WHERE id NOT IN (SELECT id FROM findings)
UNION ALL
SELECT id, s.username, s.level, s.score, if(finding = 'missing', s.created_at, players.created_at), s.updated_at,
       if(finding = 'missing', 'insert', 'replace'), TIMESTAMP '2025-03-03 12:00:00'
FROM findings JOIN ({source_rows}) s USING (id) LEFT JOIN players USING (id)
UNION ALL
SELECT id, '', 0, 0, created_at, NULL, 'delete', TIMESTAMP '2025-03-03 12:00:00'
FROM findings JOIN players USING (id)
WHERE finding = 'extra'
