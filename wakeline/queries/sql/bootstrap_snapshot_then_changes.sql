WITH records AS ({change_records}),
players AS (SELECT *, 'insert' AS cdc_operation, NULL::TIMESTAMP AS cdc_timestamp FROM ({source_rows}))
FROM ({upserted})
