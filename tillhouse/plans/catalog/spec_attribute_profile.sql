WITH documents AS (SELECT *, count(*) OVER (PARTITION BY category) AS n_documents FROM ({{current_specs}})),
counted AS (
    SELECT category, n_documents, member.key AS attribute, member.value ->> '$' AS text, count(*) AS n
    FROM documents JOIN json_each(attributes) member ON member.type <> 'NULL'
    GROUP BY ALL
)
SELECT category, attribute, CAST(sum(n) AS BIGINT) AS n_skus, sum(n) / min(n_documents) AS coverage,
       count(*) AS n_values,
       first(text ORDER BY n DESC, text) AS top_value, max(n) AS top_count
FROM counted
GROUP BY category, attribute
