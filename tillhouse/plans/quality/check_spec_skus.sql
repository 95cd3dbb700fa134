SELECT doc_id, sku, CASE WHEN coalesce(sku, '') = '' THEN 'no_sku' ELSE 'unknown_sku' END AS problem
FROM product_specs ANTI JOIN product_variants USING (sku)
