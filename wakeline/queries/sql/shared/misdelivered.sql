-- Events up to the saved position that are on the topic never, only broken, or more than once.
WITH saved AS (FROM resume_tokens ORDER BY save_no DESC LIMIT 1)
SELECT e.raw_id, e.event_id, e.operation_type, count(m.route) AS copies,
       count(*) FILTER (m.route <> 'dead') AS usable,
       CASE WHEN copies = 0 THEN 'lost' WHEN usable = 0 THEN 'unusable' ELSE 'repeated' END AS finding
FROM ({envelopes}) e
JOIN saved ON (e.cluster_t, e.cluster_i, e.event_id) <= (saved.cluster_t, saved.cluster_i, saved.event_id)
LEFT JOIN ({validated_messages}) m ON m.msg_key = encode(e.event_id)
WHERE decodable
GROUP BY e.raw_id, e.event_id, e.operation_type
HAVING usable <> 1
