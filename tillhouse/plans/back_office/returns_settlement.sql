WITH priced AS (
    SELECT return_item_id, return_id, i.sku, r.quantity, restocked,
           CAST(CAST(coalesce(price, 20.00) AS DECIMAL(20, 2)) * r.quantity AS DECIMAL(20, 2)) AS gross_amount,
           CAST(round(gross_amount * fee_rate, 2) AS DECIMAL(20, 2)) AS fee
    FROM return_items r LEFT JOIN order_items i USING (order_item_id) LEFT JOIN product_variants v ON v.sku = i.sku
    WHERE fee_rate IS NOT NULL
)
SELECT return_item_id, return_id, sku, quantity, gross_amount, fee AS restocking_fee,
       CAST(greatest(gross_amount - fee, 0) AS DECIMAL(20, 2)) AS refund_amount, coalesce(restocked, false) AS restocked
FROM priced
