-- Every change event with its envelope fields and whether it can be decoded.
WITH texts AS (SELECT unnest([raw_id, document_key, full_document]) AS text FROM change_events),
sound AS ({sound_objects}),
parsed AS (
    SELECT *,
           CASE WHEN raw_id IN (FROM sound) THEN raw_id END::JSON AS id_json,
           CASE WHEN document_key IN (FROM sound) THEN document_key END::JSON AS key_json,
           CASE WHEN full_document IN (FROM sound) THEN full_document END::JSON AS document_json
    FROM change_events
)
SELECT raw_id,
       CASE WHEN json_type(id_json, '/$oid') = 'VARCHAR' THEN id_json ->> '/$oid'
            WHEN json_type(id_json, '/_data') = 'VARCHAR' THEN id_json ->> '/_data'
            ELSE raw_id END AS event_id,
       operation_type,
       coalesce(ns.db, '') AS ns_database,
       coalesce(ns.coll, '') AS ns_collection,
       coalesce(cluster_time.t, 0) AS cluster_t,
       coalesce(cluster_time.i, 0) AS cluster_i,
       CASE WHEN json_type(key_json, '/_id') = 'VARCHAR' THEN key_json ->> '/_id' END AS document_id,
       len(json_keys(document_json))::INTEGER AS document_fields,
       key_json,
       document_json,
       (document_key IS NULL OR key_json IS NOT NULL)
           AND (full_document IS NULL OR document_json IS NOT NULL) AS decodable
FROM parsed
