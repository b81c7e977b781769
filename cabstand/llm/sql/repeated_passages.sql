-- Every byte under a 400-byte window that starts at two or more places is removed.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, encode(coalesce(text, '')) AS body FROM documents
), places AS (
    SELECT row_no, place, body[place:place] AS byte,
           CASE WHEN place + 399 <= octet_length(body) THEN md5_number(body[place:place + 399]) END AS passage
    FROM (SELECT row_no, body, unnest(range(1, octet_length(body) + 1)) AS place FROM texts)
), repeated AS (
    SELECT passage FROM places WHERE passage IS NOT NULL GROUP BY passage HAVING count(*) > 1
), marked AS (
    SELECT row_no, place, byte,
           count(repeated.passage) OVER (PARTITION BY row_no ORDER BY place ROWS 399 PRECEDING) > 0 AS removed
    FROM places LEFT JOIN repeated ON places.passage = repeated.passage
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY row_no ORDER BY place) AS opens
    FROM marked
), totals AS (
    SELECT row_no, count_if(removed) AS n_removed, count_if(opens) AS n_spans,
           string_agg(hex(byte), '' ORDER BY place) FILTER (NOT removed) AS kept
    FROM runs GROUP BY row_no
)
SELECT doc_id, octet_length(body) AS n_bytes, coalesce(n_removed, 0)::BIGINT AS n_removed,
       coalesce(n_spans, 0)::BIGINT AS n_spans, sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM texts LEFT JOIN totals USING (row_no)
