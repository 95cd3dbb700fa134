-- The number of orders that hold both of two products, by brute force.
WITH baskets AS ({{baskets}})
SELECT a.product_id, b.product_id AS partner_id, count(*) AS n_orders
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY ALL
