SELECT user_id,
       CAST(DATE '2025-09-30' - CAST(timezone('UTC', max(order_date)) AS DATE) AS INTEGER) AS days_since_last_order,
       count(*) AS total_orders
FROM shop_orders SEMI JOIN shop_users USING (user_id)
GROUP BY user_id
