SELECT sku, CAST(sum(quantity) AS BIGINT) AS qty_sold, greatest(qty_available - qty_sold, 0) AS qty_left,
       greatest(qty_sold - qty_available, 0) AS shortfall
FROM order_items JOIN product_variants USING (sku)
WHERE status = 'active' AND qty_available IS NOT NULL
GROUP BY sku, qty_available
HAVING qty_left < 5
