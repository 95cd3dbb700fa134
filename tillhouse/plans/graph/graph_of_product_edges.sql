SELECT sku, product_id
FROM product_variants v JOIN products p USING (product_id)
WHERE v.status = 'active' AND p.status = 'active'
