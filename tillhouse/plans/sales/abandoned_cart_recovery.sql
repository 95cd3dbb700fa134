WITH left_behind AS (
    SELECT cart_id, user_id, updated_at, unnest(cart_items).sku AS sku
    FROM carts WHERE status = 'abandoned' AND updated_at IS NOT NULL
), bought AS (SELECT user_id, sku, order_id, order_date FROM shop_orders JOIN order_items USING (order_id))
SELECT cart_id, c.user_id, count(DISTINCT c.sku) AS n_skus, count(DISTINCT b.sku) AS n_recovered_skus,
       first(order_id ORDER BY order_date NULLS LAST, order_id) AS first_order_id, min(order_date) AS recovered_at
FROM left_behind c
LEFT JOIN bought b ON b.user_id = c.user_id AND b.sku = c.sku
                  AND order_date > updated_at AND order_date <= updated_at + INTERVAL 168 HOURS
WHERE c.sku IS NOT NULL
GROUP BY ALL
