WITH cart_lines AS (SELECT unnest(cart_items).sku AS sku FROM carts),
logged AS (SELECT DISTINCT * FROM event_log),
counts(check_name, n_checked, n_found) AS (
    SELECT 'shop_sessions.user_id', count(c.user_id), count(p.user_id)
    FROM shop_sessions c LEFT JOIN shop_users p USING (user_id)
    UNION ALL
    SELECT 'product_variants.product_id', count(c.product_id), count(p.product_id)
    FROM product_variants c LEFT JOIN products p USING (product_id)
    UNION ALL
    SELECT 'carts.user_id', count(c.user_id), count(p.user_id)
    FROM carts c LEFT JOIN shop_users p USING (user_id)
    UNION ALL
    SELECT 'carts.session_id', count(c.session_id), count(p.session_id)
    FROM carts c LEFT JOIN shop_sessions p USING (session_id)
    UNION ALL
    SELECT 'carts.cart_items.sku', count(c.sku), count(p.sku)
    FROM cart_lines c LEFT JOIN product_variants p USING (sku)
    UNION ALL
    SELECT 'shop_orders.user_id', count(c.user_id), count(p.user_id)
    FROM shop_orders c LEFT JOIN shop_users p USING (user_id)
    UNION ALL
    SELECT 'shop_orders.cart_id', count(c.cart_id), count(p.cart_id)
    FROM shop_orders c LEFT JOIN carts p USING (cart_id)
    UNION ALL
    SELECT 'order_items.order_id', count(c.order_id), count(p.order_id)
    FROM order_items c LEFT JOIN shop_orders p USING (order_id)
    UNION ALL
    SELECT 'order_items.sku', count(c.sku), count(p.sku)
    FROM order_items c LEFT JOIN product_variants p USING (sku)
    UNION ALL
    SELECT 'payment_transactions.order_id', count(c.order_id), count(p.order_id)
    FROM payment_transactions c LEFT JOIN shop_orders p USING (order_id)
    UNION ALL
    SELECT 'return_items.order_id', count(c.order_id), count(p.order_id)
    FROM return_items c LEFT JOIN shop_orders p USING (order_id)
    UNION ALL
    SELECT 'return_items.order_item_id', count(c.order_item_id), count(p.order_item_id)
    FROM return_items c LEFT JOIN order_items p USING (order_item_id)
    UNION ALL
    SELECT 'event_log.user_id', count(c.user_id), count(p.user_id)
    FROM logged c LEFT JOIN shop_users p USING (user_id)
    UNION ALL
    SELECT 'event_log.session_id', count(c.session_id), count(p.session_id)
    FROM logged c LEFT JOIN shop_sessions p USING (session_id)
)
SELECT check_name, n_checked, n_checked - n_found AS violations FROM counts
