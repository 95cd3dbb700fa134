SELECT order_id, CAST(total_amount - (subtotal_amount + tax_amount + shipping_fee) AS DECIMAL(20, 2)) AS total_gap,
       CAST(coalesce(sum(CAST(price AS DECIMAL(20, 2)) * quantity), 0) AS DECIMAL(20, 2)) AS lines_amount,
       CAST(subtotal_amount - lines_amount AS DECIMAL(20, 2)) AS subtotal_gap,
       count(order_item_id) - count(price) AS n_unpriced
FROM shop_orders LEFT JOIN order_items USING (order_id) LEFT JOIN product_variants USING (sku)
GROUP BY order_id, total_amount, subtotal_amount, tax_amount, shipping_fee
HAVING total_gap <> 0 OR subtotal_gap <> 0 OR n_unpriced <> 0
