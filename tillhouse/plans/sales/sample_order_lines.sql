SELECT order_item_id, order_id, sku, quantity
FROM order_items
WHERE order_id IN (
    SELECT order_id FROM shop_orders
    QUALIFY row_number() OVER (ORDER BY md5('42:' || order_id), order_id) <= count(*) OVER () // 10
)
