SELECT id, finding, CASE WHEN finding = 'differs' THEN differing END AS differing_columns
FROM ({findings})
WHERE finding IS NOT NULL
