SELECT worker_id, count(*) AS records, count(DISTINCT batch_id) AS batches, count(DISTINCT id) AS ids,
       count(DISTINCT id) FILTER (workers > 1) AS shared_ids, count(*) / avg(count(*)) OVER () AS load_ratio
FROM (SELECT *, count(DISTINCT worker_id) OVER (PARTITION BY id) AS workers FROM ({deliveries}))
GROUP BY worker_id
