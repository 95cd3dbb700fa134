WITH RECURSIVE queue AS MATERIALIZED (
    SELECT cart_id, sku, quantity, added_at AS checkout_ts,
           row_number() OVER (PARTITION BY sku ORDER BY added_at, cart_id) AS turn
    FROM ({{cart_contents}})
    WHERE cart_id IN (SELECT session_id FROM event_log WHERE event_type = 'checkout' AND created_at IS NOT NULL)
), stock_before(sku, turn, stock) AS (
    SELECT sku, turn, CAST(coalesce(qty_available, 0) AS BIGINT)
    FROM queue LEFT JOIN product_variants USING (sku)
    WHERE turn = 1
    UNION ALL
    SELECT sku, turn + 1, CASE WHEN quantity <= stock THEN stock - quantity ELSE stock END
    FROM stock_before JOIN queue USING (sku, turn)
)
SELECT cart_id, sku, quantity, checkout_ts, quantity <= stock AS accepted
FROM queue JOIN stock_before USING (sku, turn)
