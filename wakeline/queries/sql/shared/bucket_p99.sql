-- The 99th percentile per tick from `counts`, which has a `cumulative` count for each tick and bucket.
SELECT tick, observations,
       CASE WHEN le = '+Inf' THEN 10
            ELSE lower + (upper - lower) * (0.99 * observations - below) / (cumulative - below) END AS p99_seconds
FROM (
    SELECT *,
           max(cumulative) OVER (PARTITION BY tick) AS observations,
           lag(cumulative, 1, 0) OVER (PARTITION BY tick ORDER BY upper) AS below
    FROM counts
)
WHERE observations > 0 AND cumulative >= 0.99 * observations
QUALIFY row_number() OVER (PARTITION BY tick ORDER BY upper) = 1
