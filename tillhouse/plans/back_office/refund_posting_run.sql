WITH due AS (
    SELECT return_item_id, r.return_id, order_id, order_item_id, r.quantity,
           coalesce(s.refund_amount, r.refund_amount) AS refund, coalesce(s.restocking_fee, r.restocking_fee) AS fee,
           order_id IN (SELECT order_id FROM shop_orders) AND greatest(abs(refund), abs(fee)) < 100000000
               AND EXISTS (FROM order_items i WHERE i.order_id = r.order_id AND i.order_item_id = r.order_item_id) AS is_sound
    FROM return_items r LEFT JOIN ({{returns_settlement}}) s USING (return_item_id)
    WHERE status = 'received'
), posted AS (
    FROM due QUALIFY bool_and(is_sound) OVER (PARTITION BY return_id)
), refunded AS (
    SELECT order_id, order_item_id, sum(quantity) AS units
    FROM return_items WHERE status = 'refunded' OR return_item_id IN (SELECT return_item_id FROM posted) GROUP BY ALL
), statuses AS (
    SELECT order_id, if(bool_and(coalesce(units >= quantity, false)), 'refunded', 'partially_refunded') AS order_status
    FROM order_items LEFT JOIN refunded USING (order_id, order_item_id) GROUP BY order_id
)
SELECT return_item_id, return_id, order_id, CAST(refund AS DECIMAL(10, 2)) AS refund_amount,
       CAST(fee AS DECIMAL(10, 2)) AS restocking_fee, order_status,
       (SELECT count(*) FROM payment_transactions p
        WHERE p.order_id = posted.order_id AND p.status IN ('captured', 'partially_refunded', order_status)) AS n_payments
FROM posted JOIN statuses USING (order_id)
