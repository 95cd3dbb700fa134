SELECT doc_id, sku, category, attributes ->> 'color' AS color, attributes ->> 'size' AS size,
       attributes ->> 'material' AS material
FROM ({{parsed_specs}})
WHERE category = 'Fashion' AND (color = 'Blue' OR size = 'L')
