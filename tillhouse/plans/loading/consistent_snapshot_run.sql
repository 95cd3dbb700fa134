WITH RECURSIVE named(check_name, row_key, parent, parent_key) AS (
    SELECT 'product_variants.product_id', sku, 'products', CAST(product_id AS VARCHAR) FROM product_variants
    UNION ALL SELECT 'shop_sessions.user_id', session_id, 'shop_users', user_id FROM shop_sessions
    UNION ALL SELECT 'carts.user_id', cart_id, 'shop_users', user_id FROM carts
    UNION ALL SELECT 'carts.session_id', cart_id, 'shop_sessions', session_id FROM carts
    UNION ALL SELECT 'carts.cart_items.sku', cart_id, 'product_variants', unnest(cart_items).sku FROM carts
    UNION ALL SELECT 'shop_orders.user_id', order_id, 'shop_users', user_id FROM shop_orders
    UNION ALL SELECT 'shop_orders.cart_id', order_id, 'carts', cart_id FROM shop_orders
    UNION ALL SELECT 'order_items.order_id', order_item_id, 'shop_orders', order_id FROM order_items
    UNION ALL SELECT 'order_items.sku', order_item_id, 'product_variants', sku FROM order_items
    UNION ALL SELECT 'payment_transactions.order_id', payment_txn_id, 'shop_orders', order_id FROM payment_transactions
    UNION ALL SELECT 'return_items.order_id', return_item_id, 'shop_orders', order_id FROM return_items
    UNION ALL SELECT 'return_items.order_item_id', return_item_id, 'order_items', order_item_id FROM return_items
    UNION ALL SELECT 'event_log.user_id', event_id, 'shop_users', user_id FROM event_log
    UNION ALL SELECT 'event_log.session_id', event_id, 'shop_sessions', session_id FROM event_log
), known(parent, parent_key) AS (
    SELECT 'product_variants', sku FROM product_variants
    UNION ALL SELECT 'shop_users', user_id FROM shop_users
    UNION ALL SELECT 'shop_sessions', session_id FROM shop_sessions
    UNION ALL SELECT 'products', product_id FROM products
    UNION ALL SELECT 'carts', cart_id FROM carts
    UNION ALL SELECT 'shop_orders', order_id FROM shop_orders
    UNION ALL SELECT 'order_items', order_item_id FROM order_items
), lost(table_name, row_key, depth, check_name) AS (
    SELECT split_part(check_name, '.', 1), row_key, 1, check_name
    FROM named ANTI JOIN known USING (parent, parent_key)
    WHERE parent_key IS NOT NULL
    UNION
    SELECT split_part(n.check_name, '.', 1), n.row_key, depth + 1, n.check_name
    FROM named n JOIN lost ON n.parent = lost.table_name AND n.parent_key = lost.row_key
)
FROM lost QUALIFY row_number() OVER (PARTITION BY table_name, row_key ORDER BY depth, check_name) = 1
