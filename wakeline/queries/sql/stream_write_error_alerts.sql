WITH tallies AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, started_at) AS period_start, error_code, count(DISTINCT batch_id) AS tally
    FROM batch_writes
    GROUP BY ALL
)
SELECT period_start, sum(tally)::BIGINT AS batches, (sum(tally) FILTER (error_code IS NOT NULL))::BIGINT AS failed,
       first(error_code ORDER BY tally DESC, error_code) FILTER (error_code IS NOT NULL) AS top_error,
       failed >= 2 AND failed * 20 >= batches AS alert
FROM tallies
GROUP BY period_start
HAVING failed > 0
