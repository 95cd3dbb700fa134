SELECT table_name, CAST(timezone('UTC', moment) AS DATE) AS stored_day, count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users, min(id) AS min_id, max(id) AS max_id,
       min(moment) AS first_at, max(moment) AS last_at
FROM (SELECT 'event_log' AS table_name, event_id AS id, user_id, created_at AS moment FROM event_log
      UNION SELECT 'shop_orders', order_id, user_id, order_date FROM shop_orders)
GROUP BY ALL
