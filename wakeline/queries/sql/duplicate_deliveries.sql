SELECT event_id, count(*) AS deliveries, count(DISTINCT (partition_id, msg_offset)) AS messages,
       CASE WHEN messages = 1 THEN 'reread' WHEN messages = deliveries THEN 'republished' ELSE 'both' END AS cause,
       count(DISTINCT (username, level, score, updated_at)) AS payloads,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM ({deliveries})
GROUP BY event_id
HAVING deliveries >= 2
