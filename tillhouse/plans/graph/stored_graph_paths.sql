WITH of_product AS ({{graph_of_product_edges}}), buys AS (
    SELECT user_id, order_id, product_id, regexp_matches(lower(name), 'headphones|earbuds') AS is_keyword
    FROM ({{graph_purchased_edges}}) JOIN of_product USING (sku) JOIN products USING (product_id)
), matches(pattern, user_id, product_id) AS (
    SELECT 'bought_with', user_id, other.product_id
    FROM buys keyword JOIN buys other USING (user_id, order_id)
    WHERE keyword.is_keyword AND NOT other.is_keyword
    UNION ALL
    SELECT 'viewed_and_bought', user_id, product_id FROM buys JOIN ({{graph_viewed_edges}}) USING (user_id, product_id)
    UNION ALL
    SELECT 'carted_not_bought', user_id, product_id
    FROM ({{graph_cart_edges}}) JOIN of_product USING (sku) ANTI JOIN buys USING (user_id, product_id)
    WHERE edge_type = 'ADDED_TO_CART'
)
SELECT pattern, product_id, name, count(*) AS n_paths, count(DISTINCT user_id) AS n_customers
FROM matches JOIN products USING (product_id)
GROUP BY ALL
