SELECT DISTINCT raw_id, partition_id, msg_offset, make_timestamp(cluster_t * 1000000) AS changed_at,
       epoch_us(published_at) - cluster_t * 1000000 AS delay_us
FROM ({envelopes})
JOIN topic_messages ON msg_key = encode(event_id)
WHERE published_at BETWEEN changed_at - INTERVAL 10 MINUTE AND changed_at + INTERVAL 2 HOUR
