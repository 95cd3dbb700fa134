WITH priced AS (
    SELECT order_item_id, order_id, CAST(100 * greatest(coalesce(line_amount, 0), 0) AS HUGEINT) AS cents
    FROM ({{order_line_price_snapshot}})
), weighed AS (
    SELECT *, if(max(cents) OVER (PARTITION BY order_id) = 0, 1, cents) AS weight FROM priced
), running AS (
    SELECT *, sum(weight) OVER (PARTITION BY order_id ORDER BY order_item_id) AS so_far,
           sum(weight) OVER (PARTITION BY order_id) AS whole
    FROM weighed
), rounded AS (
    SELECT *, [sign(amount) * ((CAST(200 * abs(amount) AS HUGEINT) * so_far + whole) // (2 * whole))
               FOR amount IN [subtotal_amount, tax_amount, shipping_fee]] AS given
    FROM running JOIN shop_orders USING (order_id)
), parts AS (
    SELECT *, coalesce(lag(given) OVER (PARTITION BY order_id ORDER BY order_item_id), [0, 0, 0]) AS earlier
    FROM rounded
)
SELECT order_item_id, parts.order_id, user_id, parts.status AS order_status, order_date, i.sku, v.product_id, category,
       quantity,
       CAST(given[1] - earlier[1] AS BIGINT) * 0.01 AS subtotal,
       CAST(given[2] - earlier[2] AS BIGINT) * 0.01 AS tax,
       CAST(given[3] - earlier[3] AS BIGINT) * 0.01 AS shipping,
       coalesce(refunded, 0) AS refunds,
       subtotal + tax + shipping - refunds AS net
FROM parts
JOIN order_items i USING (order_item_id)
LEFT JOIN (SELECT order_item_id, sum(refund_amount) AS refunded FROM return_items GROUP BY ALL) USING (order_item_id)
LEFT JOIN product_variants v ON v.sku = i.sku
LEFT JOIN products p ON p.product_id = v.product_id
