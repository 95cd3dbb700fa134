WITH placed AS (SELECT c.*, device_id FROM carts c LEFT JOIN shop_sessions USING (session_id))
SELECT user_id, session_id, device_id, 'cart_add' AS event_type, item.sku AS sku,
       coalesce('{"qty":' || item.quantity || '}', '{}') AS metadata_json, item.added_at AS created_at
FROM (SELECT *, unnest(cart_items) AS item FROM placed)
UNION ALL
SELECT user_id, session_id, device_id, 'checkout', NULL, '{"channel":"web"}', updated_at
FROM placed WHERE status = 'converted'
