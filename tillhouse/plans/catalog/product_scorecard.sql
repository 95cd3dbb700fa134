WITH traffic AS (
    SELECT product_id, count(*) FILTER (event_type = 'view') AS views, count(*) FILTER (event_type = 'cart_add') AS adds
    FROM ({{distinct_events}}) JOIN product_variants USING (sku) GROUP BY ALL
), sales AS (
    SELECT product_id, sum(quantity) AS sold, sum(quantity * CAST(price AS DECIMAL(20, 2))) AS revenue
    FROM order_items JOIN product_variants USING (sku) GROUP BY ALL
), taken_back AS (
    SELECT product_id, sum(r.quantity) AS returned
    FROM return_items r JOIN order_items USING (order_item_id) JOIN product_variants USING (sku) GROUP BY ALL
), shelves AS (SELECT product_id, sum(qty_available) AS available FROM product_variants GROUP BY ALL)
SELECT product_id, category, coalesce(views, 0) AS n_views, coalesce(adds, 0) AS n_adds,
       CAST(coalesce(sold, 0) AS BIGINT) AS units_sold, CAST(coalesce(revenue, 0) AS DECIMAL(24, 2)) AS sales_value,
       CAST(coalesce(returned, 0) AS BIGINT) AS units_returned, CAST(coalesce(available, 0) AS BIGINT) AS stock,
       CASE WHEN sold > 0 THEN units_returned / sold END AS return_rate,
       rank() OVER (PARTITION BY category ORDER BY coalesce(revenue, 0) DESC) AS category_rank
FROM products
LEFT JOIN traffic USING (product_id) LEFT JOIN sales USING (product_id)
LEFT JOIN taken_back USING (product_id) LEFT JOIN shelves USING (product_id)
