-- Each language's 2,000 strongest collocations, from a plain count of all n-grams.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
           )), '[^\x20\x09]+') AS words
    FROM documents
), grams AS (
    SELECT lang, unnest(flatten([[words[i:i + k - 1] FOR i IN range(1, len(words) - k + 2)] FOR k IN [1, 2, 3, 4]])) AS words
    FROM pieces
), counts AS (
    SELECT lang, words, count(*) AS f FROM grams GROUP BY ALL HAVING f >= 30
), inner_parts AS (
    SELECT lang, f, unnest(if(len(words) = 3, [words[1:2], words[2:3]],
                              [words[1:2], words[2:3], words[3:4], words[1:3], words[2:4]])) AS words
    FROM counts WHERE len(counts.words) >= 3
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k
    FROM counts
    WHERE NOT EXISTS (
        FROM inner_parts longer
        WHERE longer.lang = counts.lang AND longer.words = counts.words AND 100 * longer.f >= 80 * counts.f
    )
), weakest AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.f AS l, rest.f AS r,
           CAST(2000000 * CAST(a AS HUGEINT) // (l + r) AS BIGINT) AS score
    FROM cuts
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, CAST(sum(len(words)) AS BIGINT) AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
