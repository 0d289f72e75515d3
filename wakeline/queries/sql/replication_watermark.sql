WITH events AS (
    SELECT min(cdc_timestamp) AS changed_at, min(written_at) AS written_at
    FROM ({write_attempts})
    WHERE cdc_timestamp <> TIMESTAMP '1970-01-01'
    GROUP BY event_id
),
ticks AS (SELECT DISTINCT date_trunc('minute', unnest([changed_at, written_at])) + INTERVAL 1 MINUTE AS tick FROM events)
SELECT tick, coalesce(min(changed_at) FILTER (changed_at < tick AND written_at >= tick), tick) AS watermark,
       count(*) FILTER (changed_at < tick AND written_at >= tick) AS pending_events,
       count(*) FILTER (written_at < tick) AS written_events,
       count(*) FILTER (changed_at < tick AND written_at IS NULL) AS lost_events
FROM ticks, events
WHERE tick IS NOT NULL
GROUP BY tick
