-- One row per byte, with a digest of the 200-byte string that starts there.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, encode(coalesce(text, '')) AS data FROM documents
), bytes AS (
    SELECT number, place, hex(data[place:place]) AS digits,
           CASE WHEN place + 199 <= octet_length(data) THEN md5_number(data[place:place + 199]) END AS string
    FROM (SELECT *, unnest(range(1, octet_length(data) + 1)) AS place FROM texts)
), counted AS (
    SELECT number, place, digits, count(string) OVER (PARTITION BY string) > 1 AS repeats FROM bytes
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY number ORDER BY place ROWS 199 PRECEDING) AS goes FROM counted
), runs AS (
    SELECT *, goes AND NOT lag(goes, 1, false) OVER (PARTITION BY number ORDER BY place) AS opens_span FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (goes) AS n_removed, count(*) FILTER (opens_span) AS n_spans,
       sha256(unhex(coalesce(string_agg(digits, '' ORDER BY place) FILTER (NOT goes), ''))) AS kept_sha256
FROM texts LEFT JOIN runs USING (number)
GROUP BY number, doc_id
