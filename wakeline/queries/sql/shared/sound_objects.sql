-- Those of `texts` that are exactly one JSON object without repeated keys.
-- DuckDB also reads trailing commas, NaN and Infinity, which JSON does not allow.
SELECT text
FROM (
    SELECT DISTINCT text FROM texts
    WHERE CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' END
      AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
) candidate, json_tree(CASE WHEN json_valid(text) THEN text END) node
GROUP BY text
HAVING count(*) = count(DISTINCT (node.parent, node.key))
