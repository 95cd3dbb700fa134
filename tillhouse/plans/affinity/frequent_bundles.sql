WITH RECURSIVE members AS MATERIALIZED ({{baskets}}), held(order_id, bundle) AS (
    SELECT order_id, [product_id] FROM members
    UNION ALL
    SELECT order_id, list_append(bundle, product_id)
    FROM held JOIN members USING (order_id)
    WHERE len(bundle) < 4 AND product_id > bundle[-1]
    QUALIFY count(*) OVER (PARTITION BY bundle, product_id) >= 5
)
SELECT array_to_string(bundle, ',') AS product_ids, CAST(len(bundle) AS INTEGER) AS n_products, count(*) AS n_orders
FROM held
WHERE len(bundle) > 1
GROUP BY ALL
