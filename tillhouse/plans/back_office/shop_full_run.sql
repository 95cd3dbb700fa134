WITH sold AS (SELECT * FROM ({{allocate_stock}}) WHERE accepted),
settled AS ({{returns_settlement}}),
booked AS ({{priced_checkouts}}),
movements AS (
    SELECT sku, sum(quantity) AS movement
    FROM (SELECT sku, quantity FROM settled WHERE restocked UNION ALL SELECT sku, -quantity FROM sold)
    GROUP BY sku
), totals(table_name, n_rows, total) AS (
    SELECT 'cart', count(*), CAST(count(*) FILTER (status = 'converted') AS DECIMAL(24, 2)) FROM ({{cart_lifecycle}})
    UNION ALL SELECT 'cart_items', count(*), CAST(sum(quantity) AS BIGINT) FROM ({{cart_contents}})
    UNION ALL SELECT 'orders', count(*), sum(total_amount) FROM booked
    UNION ALL SELECT 'order_items', count(*), CAST(sum(quantity) AS BIGINT) FROM sold
    UNION ALL SELECT 'payment_transactions', count(*), sum(total_amount) FROM booked
    UNION ALL SELECT 'shipments', count(*), count(delivered_at) FROM ({{shipment_windows}})
    UNION ALL SELECT 'return_items', count(*), sum(refund_amount) FROM settled
    UNION ALL
    SELECT 'inventory', count(*),
           CAST(sum(if(movement <> 0, greatest(qty_available + movement, 0), qty_available)) AS BIGINT)
    FROM product_variants LEFT JOIN movements USING (sku)
    WHERE qty_available IS NOT NULL
)
SELECT table_name, n_rows, CAST(coalesce(total, 0) AS DECIMAL(24, 2)) AS control_total FROM totals
