SELECT sku, name, brand, manufacturer, qty_available
FROM product_variants v JOIN products USING (product_id)
WHERE v.status = 'active' AND qty_available < 5
