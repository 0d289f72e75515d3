SELECT event_id,
       CASE WHEN saved_at IS NOT NULL AND published_at IS NULL THEN 'saved_unpublished'
            WHEN saved_at < published_at THEN 'saved_early'
            WHEN saved_at IS NULL AND published_at IS NOT NULL THEN 'published_unsaved' END AS finding,
       published_at, saved_at
FROM (
    SELECT event_id, min(attempted_at) FILTER (call_type = 'publish') AS published_at,
           min(attempted_at) FILTER (call_type = 'save_token') AS saved_at
    FROM capture_attempts
    WHERE error_code IS NULL
    GROUP BY event_id
)
WHERE finding IS NOT NULL
