SELECT level, count(*) AS live_players, sum(coalesce(score, 0))::DECIMAL(38, 0) AS total_score
FROM ({current_players})
WHERE cdc_operation IN ('insert', 'update', 'replace')
GROUP BY level
