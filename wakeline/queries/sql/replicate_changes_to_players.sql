WITH records AS ({change_records})
FROM ({upserted})
