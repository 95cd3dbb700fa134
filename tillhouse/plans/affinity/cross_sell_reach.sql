WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM ({{basket_pairs}}) WHERE n_orders >= 2),
reached(product_id, hops, nearest_seed_id) USING KEY (product_id) AS (
    SELECT product_id, 0, product_id FROM products WHERE regexp_matches(lower(name), 'headphones|earbuds')
    UNION ALL
    SELECT partner_id, min(hops) + 1, min(nearest_seed_id)
    FROM reached JOIN links USING (product_id)
    WHERE partner_id NOT IN (SELECT product_id FROM recurring.reached)
    GROUP BY partner_id
)
SELECT * FROM reached
