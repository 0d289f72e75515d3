-- The players table after `records`, applied in the order of their `position`.
SELECT record.id, record.username, record.level, record.score,
       CASE WHEN players.id IS NOT NULL THEN players.created_at
            ELSE first_value(record.created_at) OVER (PARTITION BY record.id ORDER BY position) END AS created_at,
       record.updated_at, record.cdc_operation, record.cdc_timestamp
FROM records record
LEFT JOIN players ON players.id = record.id
QUALIFY row_number() OVER (PARTITION BY record.id ORDER BY position DESC) = 1
UNION ALL
SELECT * FROM players WHERE id NOT IN (SELECT id FROM records)
