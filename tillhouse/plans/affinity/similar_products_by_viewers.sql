WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT product_id, user_id FROM event_log JOIN product_variants USING (sku)
          WHERE event_type = 'view' AND user_id IS NOT NULL)
    QUALIFY n >= 5
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_shared,
       n_shared / (a.n + b.n - n_shared) AS jaccard
FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
HAVING 10 * n_shared >= 3 * (a.n + b.n - n_shared)
