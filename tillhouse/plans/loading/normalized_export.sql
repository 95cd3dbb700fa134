SELECT 'categories' AS table_name, count(DISTINCT category) AS n_rows FROM products
UNION ALL SELECT 'address', count(address) FROM shop_users
UNION ALL SELECT 'users', count(*) FROM shop_users
UNION ALL SELECT 'devices', count(DISTINCT device_id) FROM shop_sessions
UNION ALL SELECT 'session', count(*) FROM shop_sessions
UNION ALL SELECT 'product', count(*) FROM products
UNION ALL SELECT 'product_variant', count(*) FROM product_variants
UNION ALL SELECT 'inventory', count(coalesce(qty_available, qty_reserved)) FROM product_variants
UNION ALL SELECT 'cart', count(*) FROM carts
UNION ALL SELECT 'cart_items', count(*) FROM (SELECT unnest(cart_items) FROM carts)
UNION ALL SELECT 'orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'shipments', count(*) FROM (SELECT unnest(shipments) FROM shop_orders)
UNION ALL SELECT 'payment_transactions', count(*) FROM payment_transactions
UNION ALL SELECT 'returns', count(DISTINCT return_id) FROM return_items
UNION ALL SELECT 'return_items', count(*) FROM return_items
UNION ALL SELECT 'event_log', count(DISTINCT event_id) FROM event_log
