WITH taken AS (FROM ({topic_records}) WHERE cdc_operation <> 'delete')
SELECT field_name, count(event_id) AS messages,
       count(event_id) FILTER ((document ->> field_name) IS NULL) AS absent,
       count(document ->> field_name) FILTER (
           CASE field_name WHEN '_id' THEN (document ->> field_name) = ''
                           WHEN 'created_at' THEN created_at IS NULL
                           WHEN 'updated_at' THEN updated_at IS NULL END
       ) AS unusable
FROM unnest(['_id', 'username', 'level', 'score', 'created_at', 'updated_at']) fields(field_name)
LEFT JOIN taken ON true
GROUP BY ALL
