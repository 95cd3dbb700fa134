SELECT DISTINCT event_id, if(event_type = 'cart_add', 'ADDED_TO_CART', 'REMOVED_FROM_CART') AS edge_type,
       user_id, sku, strftime(timezone('UTC', created_at), '%Y-%m-%dT%H:%M:%S') AS ts, session_id, device_id
FROM event_log SEMI JOIN shop_users USING (user_id)
WHERE event_type IN ('cart_add', 'cart_remove') AND sku IN (SELECT sku FROM product_variants WHERE status = 'active')
