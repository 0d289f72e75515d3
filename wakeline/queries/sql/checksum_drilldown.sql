WITH ranges AS (
    SELECT left(sha256(id), digits) AS prefix, count(*) FILTER (in_source) AS source_rows,
           count(*) FILTER (in_target) AS target_rows, count(finding) > 0 AS differs,
           differs AND greatest(source_rows, target_rows) > 16 AS is_split
    FROM ({findings}), range(1, 65) lengths(digits)
    WHERE in_source OR in_target
    GROUP BY prefix
)
FROM ranges
WHERE length(prefix) = 1 OR left(prefix, -1) IN (SELECT prefix FROM ranges WHERE is_split)
