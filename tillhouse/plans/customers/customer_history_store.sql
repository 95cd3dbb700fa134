WITH owned(table_name, user_id, id, figure) AS (
    SELECT 'shop_orders', user_id, order_id, total_amount FROM shop_orders
    UNION ALL
    SELECT 'order_items', user_id, order_item_id, quantity FROM order_items LEFT JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'payment_transactions', user_id, payment_txn_id, amount
    FROM payment_transactions LEFT JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'return_items', user_id, return_item_id, refund_amount FROM return_items LEFT JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT DISTINCT 'event_log', user_id, event_id, CAST(event_type = 'view' AS INTEGER) FROM event_log
)
SELECT table_name, user_id, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id,
       CAST(sum(figure) AS DECIMAL(24, 2)) AS control_total
FROM owned GROUP BY ALL
