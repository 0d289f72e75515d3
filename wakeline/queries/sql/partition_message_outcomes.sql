SELECT topic, partition_id, {outcome_counts}
FROM ({validated_messages})
GROUP BY ALL
