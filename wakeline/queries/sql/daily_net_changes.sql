WITH days AS (
    SELECT *, cdc_timestamp::DATE AS change_day, count(DISTINCT event_id) OVER same_day AS events
    FROM ({deliveries})
    WINDOW same_day AS (PARTITION BY id, cdc_timestamp::DATE)
    QUALIFY position = max(position) OVER same_day
),
sides AS (
    SELECT *, cdc_operation <> 'delete' AS live_after,
           coalesce(
               lag(cdc_operation <> 'delete') OVER (PARTITION BY id ORDER BY change_day),
               id IN (SELECT id FROM players WHERE cdc_operation IS DISTINCT FROM 'delete')
           ) AS live_before
    FROM days
)
SELECT id, change_day,
       CASE WHEN live_before AND live_after THEN 'update' WHEN live_after THEN 'insert'
            WHEN live_before THEN 'delete' ELSE 'none' END AS net_operation,
       username, level, score, events
FROM sides
