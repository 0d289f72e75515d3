-- The last delivery of each event, with the row before it: the previous event's, or else the target's.
WITH timeline AS (
    SELECT *, 0 AS position FROM players
    UNION ALL BY NAME
    (FROM ({deliveries}) QUALIFY row_number() OVER (PARTITION BY id, event_id ORDER BY position DESC) = 1)
)
SELECT *, lag(timeline) OVER (PARTITION BY id ORDER BY position) AS earlier
FROM timeline
QUALIFY position > 0
