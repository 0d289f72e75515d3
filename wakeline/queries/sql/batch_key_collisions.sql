SELECT batch_id, id, count(*) AS records, count(DISTINCT event_id) AS events,
       arg_max(delivery_id, position) AS keep_delivery_id,
       arg_max(event_id, position) <> arg_max(event_id, arrival) AS reordered
FROM ({deliveries})
WHERE batch_id IS NOT NULL
GROUP BY ALL
HAVING records >= 2
