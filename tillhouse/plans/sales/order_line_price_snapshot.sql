SELECT order_item_id, order_id, i.sku, c.row_id AS price_row_id, coalesce(c.price, v.price) AS unit_price,
       CAST(CAST(unit_price AS DECIMAL(20, 2)) * quantity AS DECIMAL(20, 2)) AS line_amount
FROM order_items i
JOIN shop_orders USING (order_id)
LEFT JOIN product_variants v ON v.sku = i.sku
LEFT JOIN (SELECT * FROM ({{checked_variant_rows}}) WHERE error IS NULL) c ON c.sku = i.sku AND c.sent_at <= order_date
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY c.sent_at DESC, c.row_id DESC) = 1
