-- A filled line lies in a later copy of a repeated run exactly if it also stands at an earlier place.
-- Rows with the same doc_id are taken to have the same text.
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS number, unnest(parts) AS line
    FROM (SELECT DISTINCT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number, row_number() OVER (PARTITION BY line ORDER BY doc_id, number) > 1 AS repeats
    FROM lines
    WHERE regexp_matches(line, '[^ \t-\r]')
), judged AS (
    -- A blank line goes if the filled lines on both sides of it do.
    SELECT *,
           last_value(repeats IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY number)
           AND last_value(repeats IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY number DESC) AS goes
    FROM lines LEFT JOIN filled USING (doc_id, number)
), edited AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NOT TRUE), '') AS kept,
           count(*) FILTER (repeats) AS n_repeats
    FROM judged
    GROUP BY doc_id
)
SELECT documents.* REPLACE (kept AS text, length(kept) AS n_chars), coalesce(n_repeats, 0) AS n_removed_lines
FROM documents LEFT JOIN edited USING (doc_id)
