SELECT order_id, total_amount, count(payment_txn_id) AS n_payments,
       CAST(coalesce(sum(amount) FILTER (p.status <> 'declined'), 0) AS DECIMAL(20, 2)) AS charged_amount,
       CAST(charged_amount - total_amount AS DECIMAL(20, 2)) AS difference,
       CASE WHEN total_amount IS NULL THEN 'no_order'
            WHEN count(*) FILTER (p.status <> 'declined') = 0 THEN 'unpaid'
            WHEN difference = 0 THEN 'matched'
            WHEN difference > 0 THEN 'overpaid'
            ELSE 'underpaid' END AS outcome
FROM shop_orders FULL JOIN payment_transactions p USING (order_id)
GROUP BY order_id, total_amount
