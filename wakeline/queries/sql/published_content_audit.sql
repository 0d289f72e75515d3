WITH expected AS (
    SELECT DISTINCT ON (event_id) *
    FROM ({validated_changes})
    ORDER BY route = 'dead', cdc_timestamp DESC, ordinal DESC
),
published AS (
    SELECT *, if(reason IS DISTINCT FROM 'bad_envelope' AND nullif(event_id, '') IN (SELECT event_id FROM expected),
                 event_id, try(decode(msg_key))) AS origin
    FROM ({validated_messages})
)
SELECT partition_id, msg_offset, e.event_id,
       if('dead' IN (m.route, e.route), if(m.route = e.route, '', 'route'), concat_ws(',',
           CASE WHEN m.cdc_timestamp IS DISTINCT FROM e.cdc_timestamp THEN 'cdc_timestamp' END,
           CASE WHEN m.ordinal IS DISTINCT FROM e.ordinal THEN 'ordinal' END,
           CASE WHEN m.event_id IS DISTINCT FROM e.event_id THEN 'event_id' END,
           CASE WHEN m.cdc_operation IS DISTINCT FROM e.cdc_operation THEN 'cdc_operation' END,
           CASE WHEN m.id IS DISTINCT FROM e.id THEN 'id' END,
           CASE WHEN m.username IS DISTINCT FROM e.username THEN 'username' END,
           CASE WHEN m.level IS DISTINCT FROM e.level THEN 'level' END,
           CASE WHEN m.score IS DISTINCT FROM e.score THEN 'score' END,
           CASE WHEN m.created_at IS DISTINCT FROM e.created_at THEN 'created_at' END,
           CASE WHEN m.updated_at IS DISTINCT FROM e.updated_at THEN 'updated_at' END,
           CASE WHEN m.route <> e.route THEN 'route' END
       )) AS differing_columns
FROM published m
JOIN expected e ON m.origin = e.event_id
WHERE differing_columns <> ''
