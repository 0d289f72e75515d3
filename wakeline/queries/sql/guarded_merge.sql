WITH judged AS (
    SELECT merged.*,
           CASE WHEN players.id IS NULL THEN 'inserted'
                WHEN merged.id NOT IN (SELECT id FROM staged_records) THEN 'untouched'
                WHEN players.cdc_timestamp > merged.cdc_timestamp THEN 'stale'
                ELSE 'updated' END AS action
    FROM ({current_players}) merged
    LEFT JOIN players ON players.id = merged.id
)
FROM judged WHERE action <> 'stale'
UNION ALL
SELECT *, 'stale' FROM players WHERE id IN (SELECT id FROM judged WHERE action = 'stale')
