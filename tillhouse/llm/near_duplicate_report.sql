-- Compares every two documents that share a shingle. Rows with the same doc_id are taken to have the same text.
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT doc_id, unnest(range(len(parts))) AS place, unnest(parts) AS word
    FROM (SELECT DISTINCT doc_id, regexp_extract_all(text, '[^ \t-\r]+') AS parts FROM lowered)
), shingles AS (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
               AS shingle
    FROM words
    QUALIFY place <= greatest(count(*) OVER (PARTITION BY doc_id) - 5, 0)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id, a.size, b.doc_id AS partner
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, a.size, b.doc_id, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.doc_id, reached.size, links.partner FROM reached JOIN links ON reached.partner = links.doc_id
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(lowest, doc_id) AS component_id
FROM documents LEFT JOIN (SELECT doc_id, size, min(partner) AS lowest FROM reached GROUP BY ALL) USING (doc_id)
