SELECT product_id, name, brand, category FROM products WHERE status = 'active'
