WITH messages AS MATERIALIZED ({validated_messages}),
records AS (SELECT DISTINCT * FROM staged_records),
on_topic AS (SELECT id, arg_max(cdc_operation, position) AS operation FROM ({topic_records}) GROUP BY id),
deleted AS (
    SELECT id FROM ({current_players}) FULL JOIN on_topic USING (id) WHERE coalesce(operation, cdc_operation) = 'delete'
),
-- Bytes are spelled as hex digits with a space before each pair; 22 is the double quote.
rejects AS (SELECT string_split(regexp_replace(hex(msg_value), '..', ' \0', 'g'), ' 22') AS pieces FROM messages WHERE route <> 'valid')
SELECT id,
       (SELECT count(*) FROM records r WHERE r.id = d.id AND cdc_operation <> 'delete') AS records_removed,
       (SELECT count(*) FROM messages m WHERE m.id = d.id AND route = 'valid' AND cdc_operation <> 'delete') AS messages_removed,
       (SELECT count(*) FROM rejects WHERE list_contains(pieces[2:-2], regexp_replace(hex(d.id), '..', ' \0', 'g')))
           AS rejects_removed,
       (SELECT count(*) FROM records r WHERE r.id = d.id AND cdc_operation = 'delete')
           + (SELECT count(*) FROM messages m WHERE m.id = d.id AND route = 'valid' AND cdc_operation = 'delete') AS deletes_kept
FROM deleted d
