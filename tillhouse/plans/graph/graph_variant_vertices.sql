SELECT sku, currency, attributes ->> 'color' AS color, attributes ->> 'size' AS size, edge.product_id AS of_product_id
FROM product_variants
LEFT JOIN ({{current_specs}}) USING (sku)
LEFT JOIN ({{graph_of_product_edges}}) edge USING (sku)
WHERE status = 'active'
