SELECT sku, doc_id, category,
       (SELECT coalesce(list(key ORDER BY key), []) FROM json_each(attributes) WHERE type <> 'NULL') AS attribute_names,
       attributes ->> 'color' AS color, attributes ->> 'size' AS size, updated_at
FROM ({{current_specs}})
