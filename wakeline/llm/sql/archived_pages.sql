WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
firsts AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload) AS first_id, unhex(sha1(payload))::BIT::VARCHAR AS bits
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, i, 5))::INT + 1] FOR i IN range(1, 160, 5)], '')
           AS payload_digest,
       if(page_id IS DISTINCT FROM first_id, 'revisit', 'response') AS record_type,
       if(page_id IS DISTINCT FROM first_id, first_id, NULL) AS refers_to
FROM firsts
