SELECT return_item_id, user_id, sku, strftime(timezone('UTC', line.created_at), '%Y-%m-%dT%H:%M:%S') AS ts,
       line.quantity AS qty, return_id
FROM return_items line
JOIN shop_orders USING (order_id) JOIN order_items USING (order_item_id) SEMI JOIN shop_users USING (user_id)
WHERE sku IN (SELECT sku FROM product_variants WHERE status = 'active')
