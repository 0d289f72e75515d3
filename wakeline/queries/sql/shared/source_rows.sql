-- The source export with replication's defaults.
SELECT * REPLACE (coalesce(username, '') AS username, coalesce(level, 0) AS level, coalesce(score, 0) AS score)
FROM source_players
