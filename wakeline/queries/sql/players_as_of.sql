WITH deliveries AS ({deliveries})
SELECT TIMESTAMP '2025-03-05' AS as_of, *
FROM (WITH records AS (FROM deliveries WHERE cdc_timestamp < '2025-03-05') FROM ({upserted}))
UNION ALL
SELECT TIMESTAMP '2025-03-08', *
FROM (WITH records AS (FROM deliveries WHERE cdc_timestamp < '2025-03-08') FROM ({upserted}))
UNION ALL
SELECT TIMESTAMP '2025-03-11', *
FROM (WITH records AS (FROM deliveries WHERE cdc_timestamp < '2025-03-11') FROM ({upserted}))
