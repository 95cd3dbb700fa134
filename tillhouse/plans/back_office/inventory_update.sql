WITH moved AS (
    SELECT sku, qty_available AS qty_opening, qty_reserved,
           (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM order_items i WHERE i.sku = v.sku) AS qty_sold,
           (SELECT CAST(coalesce(sum(r.quantity), 0) AS BIGINT)
            FROM return_items r JOIN order_items i USING (order_item_id)
            WHERE restocked AND i.sku = v.sku) AS qty_restocked
    FROM product_variants v
    WHERE qty_available IS NOT NULL
)
SELECT sku, qty_opening, qty_sold, qty_restocked,
       CASE WHEN qty_sold = qty_restocked THEN qty_opening
            ELSE greatest(qty_opening - qty_sold + qty_restocked, 0) END AS qty_available,
       qty_reserved, qty_available > 0 AS in_stock
FROM moved
