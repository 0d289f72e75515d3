WITH timeline AS (
    SELECT *, 0 AS position FROM players WHERE cdc_operation IS DISTINCT FROM 'delete'
    UNION ALL BY NAME
    FROM ({deliveries})
),
last_life AS (
    FROM timeline
    QUALIFY position > coalesce(max(position) FILTER (cdc_operation = 'delete') OVER (PARTITION BY id), -1)
)
SELECT id, username, level, score, first_value(created_at) OVER (PARTITION BY id ORDER BY position) AS created_at,
       updated_at, cdc_operation, cdc_timestamp
FROM last_life
QUALIFY row_number() OVER (PARTITION BY id ORDER BY position DESC) = 1
