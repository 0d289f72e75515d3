WITH records AS ({topic_records})
FROM ({upserted})
