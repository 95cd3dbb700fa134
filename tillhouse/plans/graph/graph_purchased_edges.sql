SELECT order_item_id, user_id, sku, strftime(timezone('UTC', order_date), '%Y-%m-%dT%H:%M:%S') AS ts, quantity AS qty,
       order_id
FROM order_items JOIN shop_orders USING (order_id) SEMI JOIN shop_users USING (user_id)
WHERE sku IN (SELECT sku FROM product_variants WHERE status = 'active')
