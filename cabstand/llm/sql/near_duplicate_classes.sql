-- Documents link if their sets of five-word shingles share three quarters of their union.
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, array_to_string(words[place:place + 4], ' ') AS shingle
    FROM (SELECT row_no, words, unnest(range(1, greatest(len(words) - 3, 2))) AS place
          FROM texts WHERE len(words) > 0)
), sizes AS (
    SELECT row_no, count(*) AS size FROM shingles GROUP BY row_no
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.row_no AS one, b.row_no AS other, count(*) AS common
          FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.row_no <> b.row_no GROUP BY ALL)
    JOIN sizes a ON a.row_no = one JOIN sizes b ON b.row_no = other
    WHERE 100 * common >= 75 * (a.size + b.size - common)
), reached AS (
    SELECT row_no, doc_id AS reached_id FROM texts
    UNION
    SELECT other, reached_id FROM reached JOIN links ON one = row_no
)
SELECT doc_id, coalesce(size, 0) AS n_shingles,
       (SELECT min(reached_id) FROM reached WHERE reached.row_no = texts.row_no) AS component_id,
       (SELECT count(*) FROM links WHERE one = texts.row_no) AS n_links
FROM texts LEFT JOIN sizes USING (row_no)
