SELECT partition_id, (place + 999) // 1000 AS batch_no, count(*) AS records, count(DISTINCT id) AS ids,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM (
    SELECT *, row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset, delivery_id) AS place
    FROM ({deliveries})
)
GROUP BY ALL
