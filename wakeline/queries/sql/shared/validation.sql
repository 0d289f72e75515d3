-- Each row of `incoming`, which has the message in `text`, with its route, reason and record.
WITH texts AS (SELECT text FROM incoming),
parsed AS (SELECT *, CASE WHEN text IN ({sound_objects}) THEN text END::JSON AS envelope FROM incoming),
chosen AS (
    SELECT *,
           CASE WHEN (envelope ->> '/operation_type') = 'delete' OR (envelope ->> '/full_document') IS NULL
                THEN envelope -> '/document_key' ELSE envelope -> '/full_document' END AS document
    FROM parsed
),
extracted AS (
    SELECT *,
           envelope ->> '/id' AS event_id,
           envelope ->> '/operation_type' AS cdc_operation,
           try_cast(coalesce(envelope ->> '/cluster_time/T', '0') AS UINTEGER)::BIGINT AS seconds,
           try_cast(coalesce(envelope ->> '/cluster_time/I', '0') AS UINTEGER)::BIGINT AS ordinal,
           try_cast(coalesce(document ->> '/level', '0') AS BIGINT) AS wide_level,
           try_cast(coalesce(document ->> '/score', '0') AS BIGINT) AS score,
           list_transform(
               [document ->> '/created_at', document ->> '/updated_at'],
               lambda written: regexp_extract(
                   written,
                   '^(\d\d\d\d-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)'
                       || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))$',
                   ['local_time', 'sign', 'hh', 'mm']
               )
           ).list_transform(
               lambda part: try_cast(part.local_time AS TIMESTAMP) - to_minutes(coalesce(
                   try_cast(part.sign || part.hh AS BIGINT) * 60 + try_cast(part.sign || part.mm AS BIGINT), 0
               ))
           ) AS times
    FROM chosen
),
judged AS (
    SELECT *,
           CASE WHEN envelope IS NULL
                  OR json_type(envelope, '/id') NOT IN ('VARCHAR', 'NULL')
                  OR json_type(envelope, '/operation_type') NOT IN ('VARCHAR', 'NULL')
                  OR json_type(envelope, '/cluster_time') NOT IN ('OBJECT', 'NULL')
                  OR json_type(envelope, '/cluster_time/T') NOT IN ('UBIGINT', 'BIGINT', 'NULL')
                  OR json_type(envelope, '/cluster_time/I') NOT IN ('UBIGINT', 'BIGINT', 'NULL')
                  OR seconds IS NULL OR ordinal IS NULL THEN 'bad_envelope'
                WHEN coalesce(event_id, '') = '' THEN 'missing_event_id'
                WHEN coalesce(cdc_operation, '') = '' THEN 'missing_operation'
                WHEN json_type(document) NOT IN ('OBJECT', 'NULL')
                  OR json_type(document, '/_id') NOT IN ('VARCHAR', 'NULL')
                  OR json_type(document, '/username') NOT IN ('VARCHAR', 'NULL')
                  OR json_type(document, '/level') NOT IN ('UBIGINT', 'BIGINT', 'NULL')
                  OR json_type(document, '/score') NOT IN ('UBIGINT', 'BIGINT', 'NULL')
                  OR wide_level IS NULL OR score IS NULL THEN 'bad_document'
                WHEN try_cast(wide_level AS INTEGER) IS NULL THEN 'level_out_of_range' END AS reason
    FROM extracted
)
SELECT *,
       CASE WHEN reason IS NOT NULL THEN 'dead'
            WHEN cdc_operation IN ('insert', 'update', 'replace', 'delete') THEN 'valid'
            ELSE 'control' END AS route,
       coalesce(nullif(document ->> '/_id', ''), event_id) AS id,
       coalesce(document ->> '/username', '') AS username,
       try_cast(wide_level AS INTEGER) AS level,
       times[1] AS created_at,
       times[2] AS updated_at,
       make_timestamp(seconds * 1000000) AS cdc_timestamp
FROM judged
