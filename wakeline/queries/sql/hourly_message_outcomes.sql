SELECT date_trunc('hour', published_at) AS hour_start, {outcome_counts}
FROM ({validated_messages})
GROUP BY ALL
