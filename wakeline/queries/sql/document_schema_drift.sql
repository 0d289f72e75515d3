SELECT member.key AS field_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN regexp_full_match(member.value::VARCHAR, '-?\d+') THEN 'integer'
            WHEN member.type = 'DOUBLE' THEN 'float'
            ELSE lower(member.type) END AS json_type,
       count(*) AS documents,
       make_timestamp(min(cluster_t) * 1000000) AS first_seen,
       make_timestamp(max(cluster_t) * 1000000) AS last_seen,
       member.key IN ('_id', 'username', 'level', 'score', 'created_at', 'updated_at') AS is_mapped
FROM ({envelopes}), json_each(document_json) member
GROUP BY ALL
