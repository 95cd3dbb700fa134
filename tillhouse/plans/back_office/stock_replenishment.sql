-- Each sku's lines and receipts are one queue: a run's lines in checkout order, then the sum of its receipts.
WITH RECURSIVE receipts AS MATERIALIZED (
    SELECT *, if(received_at < TIMESTAMPTZ '2025-07-01 00:00:00+00', 1, 2) AS run
    FROM (
        SELECT DISTINCT 'delivery' AS kind, delivery_id, sku, quantity, received_at FROM stock_deliveries
        UNION ALL
        SELECT 'return', return_item_id, sku, r.quantity, created_at
        FROM return_items r JOIN order_items USING (order_item_id) WHERE restocked
    )
    WHERE quantity > 0
), queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY run, is_receipt, added_at, cart_id) AS turn
    FROM (
        SELECT sku, if(added_at < TIMESTAMPTZ '2025-07-01 00:00:00+00', 1, 2) AS run, false AS is_receipt, quantity,
               added_at, cart_id
        FROM ({{cart_contents}})
        WHERE cart_id IN (SELECT session_id FROM event_log WHERE event_type = 'checkout' AND created_at IS NOT NULL)
        UNION ALL
        SELECT sku, run, true, CAST(sum(quantity) AS BIGINT), NULL, NULL FROM receipts GROUP BY sku, run
    )
), levels(sku, turn, run, sold, stock) AS (
    SELECT sku, 0::BIGINT, 1, 0::BIGINT, qty_available::BIGINT FROM product_variants
    UNION ALL
    SELECT queue.sku, queue.turn, queue.run, if(NOT is_receipt AND quantity <= stock, quantity, 0),
           CASE WHEN is_receipt THEN greatest(coalesce(stock, 0) + quantity, 0)
                WHEN quantity <= stock THEN stock - quantity ELSE stock END
    FROM levels JOIN queue ON queue.sku = levels.sku AND queue.turn = levels.turn + 1
)
SELECT sku, CAST(first(stock ORDER BY turn) AS INTEGER) AS qty_opening,
       CAST(sum(if(run = 1, sold, 0)) AS BIGINT) AS sold_run_1,
       last(stock ORDER BY turn) FILTER (run = 1) AS qty_before_run_2,
       CAST(sum(if(run = 2, sold, 0)) AS BIGINT) AS sold_run_2,
       (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM receipts r WHERE r.sku = levels.sku AND kind = 'delivery')
           AS qty_delivered,
       (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM receipts r WHERE r.sku = levels.sku AND kind = 'return')
           AS qty_restocked,
       last(stock ORDER BY turn) AS qty_available
FROM levels GROUP BY sku
