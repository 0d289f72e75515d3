SELECT make_timestamp(coalesce(cluster_time.t, 0) * 1000000)::DATE AS event_day,
       coalesce(ns.db, '') AS ns_database, coalesce(ns.coll, '') AS ns_collection, operation_type,
       count(*) AS events, count(DISTINCT document_key) AS document_keys,
       count(*) - count(full_document) AS without_document
FROM change_events
GROUP BY ALL
