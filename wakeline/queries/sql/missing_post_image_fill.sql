WITH records AS (
    SELECT *, cdc_operation = 'update' AND username = '' AND level = 0 AND score = 0 AND updated_at IS NULL AS blank
    FROM ({deliveries})
),
donors AS (
    SELECT *, 'record' AS origin FROM records WHERE NOT blank
    UNION ALL BY NAME
    SELECT *, 'target' AS origin, 0 AS position FROM players
)
SELECT record.delivery_id, record.id, record.event_id,
       CASE WHEN donor.id IS NULL OR donor.cdc_operation = 'delete' THEN 'none' ELSE origin END AS filled_from,
       CASE WHEN filled_from <> 'none' THEN donor.username END AS username,
       CASE WHEN filled_from <> 'none' THEN donor.level END AS level,
       CASE WHEN filled_from <> 'none' THEN donor.score END AS score
FROM records record
ASOF LEFT JOIN donors donor ON donor.id = record.id AND donor.position < record.position
WHERE record.blank
