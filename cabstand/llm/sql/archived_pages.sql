-- Of equal payloads of at least 100 bytes, the first page is the response and the others revisit it.
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN original < page_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN original < page_id THEN original END AS refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           CASE WHEN strlen(payload) >= 100 THEN min(page_id) OVER (PARTITION BY payload) END AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
