SELECT user_id, order_id, order_item_id, payment_txn_id,
       order_date, shop_orders.status AS order_status, shipping_option,
       payment_type, payment_transactions.status AS payment_status, quantity, name AS product_name, brand
FROM order_items
JOIN shop_orders USING (order_id) JOIN product_variants USING (sku) JOIN products USING (product_id)
LEFT JOIN payment_transactions USING (order_id)
