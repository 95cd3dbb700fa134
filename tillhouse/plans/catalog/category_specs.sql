SELECT doc_id, sku, category, member.key AS attribute, member.value ->> '$' AS value
FROM ({{parsed_specs}}) LEFT JOIN json_each(attributes) member ON true
WHERE category = 'Fashion'
