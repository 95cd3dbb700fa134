SELECT return_item_id, user_id, line.order_id, return_id, line.status AS refund_status,
       line.created_at AS return_created_at, name AS product_name, brand, line.quantity AS returned_qty,
       refund_amount, restocking_fee
FROM return_items line
JOIN shop_orders USING (order_id) JOIN order_items USING (order_item_id)
JOIN product_variants USING (sku) JOIN products USING (product_id)
