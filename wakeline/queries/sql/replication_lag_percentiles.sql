WITH events AS (
    SELECT min(cdc_timestamp) AS changed_at, (epoch_us(min(written_at)) - epoch_us(changed_at)) / 1e6 AS lag
    FROM ({write_attempts})
    WHERE cdc_timestamp <> TIMESTAMP '1970-01-01'
    GROUP BY event_id
)
SELECT date_trunc('hour', changed_at) AS hour_start, count(*) AS events, count(*) - count(lag) AS unwritten,
       quantile_cont(lag, 0.5) AS p50_seconds, quantile_cont(lag, 0.99) AS p99_seconds, max(lag) AS max_seconds
FROM events
GROUP BY ALL
