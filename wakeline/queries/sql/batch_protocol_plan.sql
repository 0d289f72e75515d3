SELECT batch_id, count(*) AS records, count(DISTINCT id) AS ids,
       if(records >= 100, 'copy', 'insert') AS protocol,
       records >= 100 AND ids < records AS would_fail,
       CASE WHEN written_at IS NOT NULL THEN 'written' WHEN is_logged THEN 'failed' ELSE 'unknown' END AS outcome
FROM ({write_attempts})
WHERE batch_id IS NOT NULL
GROUP BY batch_id, outcome
