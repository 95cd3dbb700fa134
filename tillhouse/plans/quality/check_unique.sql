WITH occurrences(check_name, value) AS (
    SELECT 'shop_users.email', email FROM shop_users
    UNION ALL SELECT 'payment_transactions.provider_ref', provider_ref FROM payment_transactions
    UNION ALL SELECT 'product_specs.sku', sku FROM product_specs
    UNION ALL SELECT 'event_log.event_id', CAST(event_id AS VARCHAR) FROM event_log
    UNION ALL SELECT 'shop_orders.shipments.tracking_number', unnest(shipments).tracking_number FROM shop_orders
    UNION ALL SELECT 'carts.cart_items.sku', cart_id || ' ' || unnest(cart_items).sku FROM carts
), repeated AS (SELECT *, count(*) AS n FROM occurrences WHERE value IS NOT NULL GROUP BY ALL HAVING n > 1)
SELECT check_name, count(n) AS violations, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows
FROM unnest(['shop_users.email', 'payment_transactions.provider_ref', 'product_specs.sku', 'event_log.event_id',
             'shop_orders.shipments.tracking_number', 'carts.cart_items.sku']) checks(check_name)
LEFT JOIN repeated USING (check_name)
GROUP BY check_name
