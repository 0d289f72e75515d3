WITH attempts AS (SELECT DISTINCT * FROM capture_attempts)
SELECT a.call_id, arg_max(a.call_type, a.attempt_no) AS call_type, arg_max(a.event_id, a.attempt_no) AS event_id,
       count(*) AS attempts,
       CASE WHEN arg_max_null(a.error_code, a.attempt_no) IS NULL THEN 'recovered'
            WHEN max(a.attempt_no) >= 5 THEN 'exhausted' ELSE 'stopped' END AS outcome,
       arg_max_null(a.error_code, a.attempt_no) AS last_error,
       epoch_us(max(a.attempted_at)) - epoch_us(min(a.attempted_at)) AS elapsed_us,
       count(*) FILTER (
           epoch_us(later.attempted_at) - epoch_us(a.attempted_at) < least(pow(2, a.attempt_no - 1), 30) * 1e6
       ) AS short_waits
FROM attempts a
LEFT JOIN attempts later ON later.call_id = a.call_id AND later.attempt_no = a.attempt_no + 1
GROUP BY a.call_id
HAVING count(a.error_code) > 0 OR max(a.attempt_no) > 1
