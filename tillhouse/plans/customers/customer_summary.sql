WITH bought AS (
    SELECT user_id, count(*) AS n, sum(total_amount) AS total, min(order_date) AS earliest, max(order_date) AS latest
    FROM shop_orders GROUP BY ALL
), refunded AS (
    SELECT user_id, count(DISTINCT return_id) AS n, sum(refund_amount) AS total
    FROM return_items JOIN shop_orders USING (order_id) GROUP BY ALL
)
SELECT user_id,
       (SELECT count(*) FROM shop_sessions s WHERE s.user_id = u.user_id) AS n_sessions,
       (SELECT count(DISTINCT event_id) FROM event_log e
        WHERE e.user_id = u.user_id AND event_type = 'view') AS n_views,
       (SELECT count(DISTINCT event_id) FROM event_log e
        WHERE e.user_id = u.user_id AND event_type = 'search') AS n_searches,
       (SELECT count(*) FROM carts c WHERE c.user_id = u.user_id AND status = 'abandoned') AS n_abandoned_carts,
       coalesce(bought.n, 0) AS n_orders, CAST(coalesce(bought.total, 0) AS DECIMAL(20, 2)) AS order_total,
       earliest AS first_order_at, latest AS last_order_at,
       coalesce(refunded.n, 0) AS n_returns, CAST(coalesce(refunded.total, 0) AS DECIMAL(20, 2)) AS refund_total,
       CAST(order_total - refund_total AS DECIMAL(20, 2)) AS net_total
FROM shop_users u LEFT JOIN bought USING (user_id) LEFT JOIN refunded USING (user_id)
