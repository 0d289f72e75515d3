WITH saved AS (FROM resume_tokens ORDER BY save_no DESC LIMIT 1)
SELECT e.event_id AS msg_key, operation_type, ns_database, ns_collection, e.cluster_t, e.cluster_i,
       document_id, document_fields
FROM ({envelopes}) e
JOIN saved ON (e.cluster_t, e.cluster_i, e.event_id) <= (saved.cluster_t, saved.cluster_i, saved.event_id)
WHERE raw_id IN (SELECT raw_id FROM ({validated_changes}) WHERE route <> 'dead')
  AND e.event_id NOT IN (SELECT event_id FROM ({validated_messages}) WHERE route <> 'dead')
