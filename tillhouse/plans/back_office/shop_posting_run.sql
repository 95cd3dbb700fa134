WITH booked AS MATERIALIZED (
    SELECT order_id AS session_id, user_id, total_amount,
           ship_street || ship_city || ship_state || ship_country || ship_zip || payment_type || p.status IS NOT NULL
               AND greatest(abs(subtotal_amount), abs(tax_amount), abs(total_amount)) < 100000000 AS is_posted
    FROM ({{checkout_run}}) JOIN ({{order_payments}}) p USING (order_id)
), new_carts AS (
    SELECT cart_id AS session_id, row_number() OVER (ORDER BY cart_id) AS cart_number
    FROM ({{cart_lifecycle}})
    WHERE cart_id NOT IN (SELECT session_id FROM booked WHERE NOT is_posted)
), mentioned AS (
    SELECT coalesce(max(cart_id), 0) AS last_cart, coalesce(max(order_id), 0) AS last_order,
           coalesce(max(order_item_id), 0) AS last_line, coalesce(max(payment_txn_id), 0) AS last_payment
    FROM (FROM carts UNION ALL BY NAME FROM shop_orders UNION ALL BY NAME FROM order_items
          UNION ALL BY NAME FROM payment_transactions UNION ALL BY NAME FROM return_items)
)
SELECT last_line + row_number() OVER (ORDER BY session_id, sku) AS order_item_id, sku, quantity,
       last_order + dense_rank() OVER (ORDER BY session_id) AS order_id, user_id, last_cart + cart_number AS cart_id,
       total_amount, session_id, last_payment + dense_rank() OVER (ORDER BY session_id) AS payment_txn_id,
       CAST(qty_available - sum(quantity) OVER (PARTITION BY sku) AS INTEGER) AS qty_available
FROM (SELECT cart_id AS session_id, sku, quantity FROM ({{allocate_stock}}) WHERE accepted)
JOIN booked USING (session_id) JOIN new_carts USING (session_id) JOIN product_variants USING (sku), mentioned
WHERE is_posted
