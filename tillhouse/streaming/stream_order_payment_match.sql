SELECT o.order_id, order_date, total_amount, count(payment_txn_id) AS n_payments,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(20, 2)) AS paid_amount, min(created_at) AS first_paid_at,
       paid_amount < total_amount AS overdue
FROM shop_orders o
LEFT JOIN (SELECT * FROM payment_transactions WHERE status <> 'declined') p
       ON p.order_id = o.order_id AND created_at >= order_date AND created_at <= order_date + INTERVAL 15 MINUTES
WHERE order_date IS NOT NULL
GROUP BY 1, 2, 3
