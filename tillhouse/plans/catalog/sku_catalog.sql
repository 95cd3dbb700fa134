SELECT sku, product_id, category, price, qty_available FROM product_variants JOIN products USING (product_id)
