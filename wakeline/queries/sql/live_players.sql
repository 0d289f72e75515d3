WITH records AS ({topic_records})
SELECT id, username, level, score, created_at, updated_at
FROM ({upserted})
WHERE cdc_operation IN ('insert', 'update', 'replace')
