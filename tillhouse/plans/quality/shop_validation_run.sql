SELECT 'orphan_order_items' AS check_name, count(*) AS observed, CAST(NULL AS TIMESTAMPTZ) AS observed_at,
       count(*) = 0 AS ok
FROM order_items ANTI JOIN shop_orders USING (order_id)
UNION ALL SELECT 'orphan_event_sessions', count(DISTINCT event_id), NULL, count(*) = 0
FROM event_log ANTI JOIN shop_sessions USING (session_id) WHERE session_id IS NOT NULL
UNION ALL SELECT table_name, n_rows, NULL, ok FROM ({{check_volumes}})
UNION ALL SELECT coalesce('carts:' || status, 'carts_without_status'), n_carts, NULL, true FROM ({{cart_status_counts}})
UNION ALL SELECT 'first_event', NULL, min(created_at), true FROM event_log
UNION ALL SELECT 'last_event', NULL, max(created_at), true FROM event_log
