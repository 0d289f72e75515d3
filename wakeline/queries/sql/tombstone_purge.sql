WITH named AS (
    SELECT id, arg_max(username, position) AS username
    FROM ({deliveries})
    WHERE cdc_operation <> 'delete' AND username <> ''
    GROUP BY id
)
SELECT id, merged.cdc_timestamp AS deleted_at,
       coalesce(named.username, nullif(players.username, '')) AS last_username,
       coalesce(merged.cdc_timestamp < (SELECT max(received_at) FROM staged_records) - INTERVAL 7 DAY, false)
           AS purged
FROM ({current_players}) merged
LEFT JOIN named USING (id)
LEFT JOIN players USING (id)
WHERE merged.cdc_operation = 'delete'
