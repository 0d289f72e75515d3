WITH marked AS (
    SELECT *, cdc_timestamp > lag(cdc_timestamp) OVER (PARTITION BY id ORDER BY position) + INTERVAL 5 MINUTE AS opens
    FROM ({deliveries})
)
SELECT id, min(cdc_timestamp) AS first_at, max(cdc_timestamp) AS last_at, count(DISTINCT event_id) AS events,
       bool_or(cdc_operation = 'delete') AS has_delete
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY position) AS burst FROM marked)
GROUP BY id, burst
