WITH marked AS (
    SELECT *, coalesce(cdc_operation IN ('insert', 'update', 'replace'), false) AS live,
           count(*) OVER (PARTITION BY id) AS copies,
           count(DISTINCT id) OVER (
               PARTITION BY trim(translate(id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ')
           ) AS spellings
    FROM players
),
counts AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (copies > 1) AS duplicate_id,
           count(*) FILTER (spellings > 1) AS lookalike_id,
           count(*) FILTER (NOT live AND cdc_operation IS DISTINCT FROM 'delete') AS unknown_operation,
           count(*) FILTER (username IS NULL OR level IS NULL OR score IS NULL OR cdc_timestamp IS NULL) AS null_value,
           count(*) FILTER (created_at IS NULL) AS no_created_at,
           count(*) FILTER (live AND username = '' AND level = 0 AND score = 0) AS blank_live_row,
           count(*) FILTER (live AND (level < 1 OR level > 100)) AS level_outside_range,
           count(*) FILTER (updated_at < created_at) AS updated_before_created
    FROM marked
)
SELECT rule_name, violations, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME rule_name VALUE violations)
