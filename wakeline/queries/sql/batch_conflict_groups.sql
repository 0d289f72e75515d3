WITH RECURSIVE pairs AS ({conflicts}),
links AS (SELECT batch_a AS here, batch_b AS there FROM pairs UNION ALL SELECT batch_b, batch_a FROM pairs),
reach(batch_id, origin) AS (
    SELECT DISTINCT here, here FROM links
    UNION
    SELECT there, origin FROM reach JOIN links ON here = batch_id WHERE origin < there
),
members AS (
    SELECT batch_id, min(origin) AS group_id, max(error_code) AS error_code
    FROM reach JOIN batch_writes USING (batch_id)
    GROUP BY batch_id
)
SELECT batch_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_batches,
       count(error_code) OVER (PARTITION BY group_id) AS group_failed
FROM members
