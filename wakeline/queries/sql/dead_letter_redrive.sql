-- Repairs the text of the message, for numbers that are quoted or have a fraction of zeros.
WITH rejected AS (FROM ({validated_messages}) WHERE reason = 'bad_document'),
incoming AS (
    SELECT partition_id, msg_offset,
           regexp_replace(
               text, '("(?:level|score)"\s*:\s*)(?:"(-?)0*(\d+)"|(-?\d+)\.0+)(\s*[,}])', '\1\2\3\4\5', 'g'
           ) AS text
    FROM rejected
)
SELECT partition_id, msg_offset, event_id IS NOT NULL AS recovered,
       event_id, id, username, level, score, cdc_operation, cdc_timestamp
FROM incoming
LEFT JOIN (FROM ({validation}) WHERE route = 'valid') USING (partition_id, msg_offset)
