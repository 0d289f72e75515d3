SELECT delivery_id, id, cdc_operation, batch_id,
       CASE WHEN arrival = min(arrival) OVER (PARTITION BY id) AND id NOT IN (SELECT id FROM players)
            THEN 'inserted' ELSE 'updated' END AS status
FROM ({deliveries})
