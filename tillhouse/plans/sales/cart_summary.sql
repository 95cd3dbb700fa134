SELECT cart_id, device_type, count(*) AS item_count, CAST(sum(price) AS DECIMAL(20, 2)) AS total_price,
       CAST(sum(coalesce(item.quantity, 0)) AS BIGINT) AS unit_count,
       CAST(sum(CAST(price AS DECIMAL(20, 2)) * coalesce(item.quantity, 0)) AS DECIMAL(20, 2)) AS total_value
FROM (SELECT cart_id, session_id, unnest(cart_items) AS item FROM carts)
JOIN product_variants ON sku = item.sku JOIN shop_sessions USING (session_id)
WHERE device_id IS NOT NULL
GROUP BY ALL
