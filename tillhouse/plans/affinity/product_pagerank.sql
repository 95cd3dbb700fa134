WITH RECURSIVE bought AS (
    SELECT DISTINCT 'u' || user_id AS buyer, 'p' || product_id AS product, product_id
    FROM order_items JOIN shop_orders USING (order_id) JOIN product_variants USING (sku)
), links AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY src) AS degree, count(DISTINCT src) OVER () AS n
    FROM (SELECT buyer AS src, product AS dst FROM bought UNION ALL SELECT product, buyer FROM bought)
), scores(step, vertex, score) AS (
    SELECT DISTINCT 0, src, 1 / n FROM links
    UNION ALL
    SELECT step + 1, dst, 0.15 / min(n) + 0.85 * sum(score / degree)
    FROM scores JOIN links ON src = vertex WHERE step < 20 GROUP BY step, dst
)
SELECT product_id, count(*) AS n_buyers, min(score) AS score
FROM bought JOIN scores ON vertex = product AND step = 20
GROUP BY product_id
