SELECT id, event_id, cdc_operation, cdc_timestamp,
       CASE WHEN earlier.id IS NULL THEN 'unknown'
            WHEN earlier.cdc_operation = 'delete' THEN 'deleted'
            ELSE 'live' END AS prior_state
FROM ({events_with_prior})
WHERE (prior_state = 'live' AND cdc_operation = 'insert')
   OR (prior_state <> 'live' AND cdc_operation IN ('update', 'replace', 'delete'))
