-- The latency buckets with their lower and upper bounds in seconds.
SELECT le, lag(le::DOUBLE, 1, 0) OVER (ORDER BY le::DOUBLE) AS lower, le::DOUBLE AS upper
FROM unnest(['0.005', '0.01', '0.025', '0.05', '0.1', '0.25', '0.5', '1', '2.5', '5', '10', '+Inf']) bounds(le)
