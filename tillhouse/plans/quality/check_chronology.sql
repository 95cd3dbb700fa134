WITH parcels AS (SELECT order_date, unnest(shipments, recursive := true) FROM shop_orders)
SELECT 'event_outside_window' AS check_name, count(DISTINCT event_id) AS violations FROM event_log
WHERE created_at < TIMESTAMPTZ '2025-02-23 00:00:00+00' OR created_at >= TIMESTAMPTZ '2025-10-01 00:00:00+00'
UNION ALL SELECT 'order_outside_window', count(*) FROM shop_orders
WHERE order_date < TIMESTAMPTZ '2025-02-23 00:00:00+00' OR order_date >= TIMESTAMPTZ '2025-10-01 00:00:00+00'
UNION ALL SELECT 'event_outside_session', count(DISTINCT event_id)
FROM event_log e JOIN shop_sessions s USING (session_id)
WHERE e.created_at < s.created_at OR e.created_at > s.expires_at
UNION ALL SELECT 'session_ends_before_start', count(*) FROM shop_sessions WHERE expires_at < created_at
UNION ALL SELECT 'paid_before_order', count(*) FROM shop_orders WHERE paid_at < order_date
UNION ALL SELECT 'payment_before_order', count(*) FROM payment_transactions JOIN shop_orders USING (order_id)
WHERE created_at < order_date
UNION ALL SELECT 'return_before_order', count(*) FROM return_items JOIN shop_orders USING (order_id)
WHERE created_at < order_date
UNION ALL SELECT 'shipped_before_order', count(*) FROM parcels WHERE shipped_at < order_date
UNION ALL SELECT 'delivered_before_shipped', count(*) FROM parcels WHERE delivered_at < shipped_at
