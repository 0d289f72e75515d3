WITH sides AS (
    SELECT *,
           CASE WHEN earlier.id IS NOT NULL AND earlier.cdc_operation IS DISTINCT FROM 'delete'
                THEN struct_pack(username := earlier.username, level := earlier.level, score := earlier.score)
           END AS was,
           CASE WHEN cdc_operation <> 'delete' THEN struct_pack(username, level, score) END AS became
    FROM ({events_with_prior})
)
SELECT id, event_id, cdc_timestamp,
       CASE WHEN was IS NOT DISTINCT FROM became THEN 'none'
            WHEN was IS NULL THEN 'insert'
            WHEN became IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       was.username AS old_username, was.level AS old_level, was.score AS old_score,
       became.username AS new_username, became.level AS new_level, became.score AS new_score
FROM sides
