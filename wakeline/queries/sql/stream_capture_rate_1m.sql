SELECT time_bucket(INTERVAL 5 SECOND, make_timestamp(coalesce(cluster_time.t, 0) * 1000000))
           + to_seconds(5 * ahead) AS tick,
       count(*) AS events, count(*) FILTER (operation_type = 'delete') AS deletes, count(*) / 60 AS rate
FROM change_events, range(1, 13) ticks(ahead)
GROUP BY tick
