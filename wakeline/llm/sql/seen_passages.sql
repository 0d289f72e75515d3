WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (SELECT n, doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS phrase
    FROM places
),
judged AS (SELECT *, (len(phrase) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY phrase)) IS TRUE AS seen FROM windows),
covered AS (SELECT *, bool_or(seen) OVER (PARTITION BY n ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged)
SELECT texts.doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (n)
GROUP BY n, texts.doc_id
