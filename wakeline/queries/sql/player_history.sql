WITH openers AS (
    SELECT *, (username, level, score, cdc_operation = 'delete') AS content
    FROM ({deliveries})
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY position)
)
SELECT id, row_number() OVER timeline AS version_no, event_id, username, level, score,
       cdc_operation = 'delete' AS is_deleted, cdc_timestamp AS valid_from,
       lead(cdc_timestamp) OVER timeline AS valid_to
FROM openers
WINDOW timeline AS (PARTITION BY id ORDER BY position)
