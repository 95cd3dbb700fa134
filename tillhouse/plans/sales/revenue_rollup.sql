WITH counted AS (
    SELECT *, CAST(date_trunc('month', timezone('UTC', order_date)) AS DATE) AS order_month,
           (SELECT sum(refund_amount) FROM return_items r WHERE r.order_id = o.order_id) AS refunded
    FROM shop_orders o
    WHERE order_date IS NOT NULL AND status IS DISTINCT FROM 'cancelled'
)
SELECT CASE grouping(order_month, ship_country, ship_state)
            WHEN 0 THEN 'state' WHEN 1 THEN 'country' WHEN 3 THEN 'month' ELSE 'total' END AS level,
       order_month, ship_country, ship_state, count(*) AS n_orders, count(DISTINCT user_id) AS n_buyers,
       CAST(coalesce(sum(subtotal_amount), 0) AS DECIMAL(20, 2)) AS subtotal,
       CAST(coalesce(sum(tax_amount), 0) AS DECIMAL(20, 2)) AS tax,
       CAST(coalesce(sum(shipping_fee), 0) AS DECIMAL(20, 2)) AS shipping,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20, 2)) AS total,
       CAST(coalesce(sum(refunded), 0) AS DECIMAL(20, 2)) AS refunds,
       CAST(total - refunds AS DECIMAL(20, 2)) AS net
FROM counted
GROUP BY ROLLUP (order_month, ship_country, ship_state)
