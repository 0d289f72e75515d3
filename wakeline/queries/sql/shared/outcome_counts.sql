-- The aggregates that count validated messages by route and reason.
count(*) AS messages,
count(*) FILTER (route = 'valid') AS valid,
count(*) FILTER (route = 'control') AS control,
count(*) FILTER (reason = 'bad_envelope') AS bad_envelope,
count(*) FILTER (reason = 'missing_event_id') AS missing_event_id,
count(*) FILTER (reason = 'missing_operation') AS missing_operation,
count(*) FILTER (reason = 'bad_document') AS bad_document,
count(*) FILTER (reason = 'level_out_of_range') AS level_out_of_range,
count(reason) / count(*) AS dead_share
