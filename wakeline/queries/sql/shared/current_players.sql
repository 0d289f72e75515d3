-- The players table after all staged records in event order.
WITH records AS ({deliveries})
FROM ({upserted})
