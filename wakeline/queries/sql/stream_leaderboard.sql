SELECT (row_number() OVER (ORDER BY score DESC, id))::INTEGER AS place, id, username, level, score
FROM ({current_players})
WHERE cdc_operation IN ('insert', 'update', 'replace') AND score IS NOT NULL
QUALIFY place <= 100
