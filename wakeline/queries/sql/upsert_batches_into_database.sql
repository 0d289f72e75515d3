WITH records AS (SELECT * REPLACE (arrival AS position) FROM ({deliveries}))
FROM ({upserted})
