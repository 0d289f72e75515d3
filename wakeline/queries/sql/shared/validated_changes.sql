-- The change events as they are once published and validated.
WITH incoming AS (
    SELECT raw_id, json_object(
               'id', event_id, 'operation_type', operation_type,
               'cluster_time', json_object('T', cluster_t, 'I', cluster_i),
               'document_key', key_json, 'full_document', document_json
           )::VARCHAR AS text
    FROM ({envelopes})
    WHERE decodable
)
FROM ({validation})
