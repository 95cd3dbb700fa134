WITH traffic AS (
    SELECT product_id, count(DISTINCT event_id) AS n
    FROM products LEFT JOIN product_variants USING (product_id) LEFT JOIN event_log USING (sku)
    GROUP BY ALL
), placed AS (
    SELECT n, row_number() OVER (ORDER BY n DESC, product_id) - 1 AS place,
           CAST(10 * place // count(*) OVER () + 1 AS INTEGER) AS decile
    FROM traffic
)
SELECT decile, count(*) AS n_products, CAST(sum(n) AS BIGINT) AS n_events,
       sum(n) / nullif(sum(sum(n)) OVER (), 0) AS share,
       sum(sum(n)) OVER (ORDER BY decile) / nullif(sum(sum(n)) OVER (), 0) AS cumulative_share
FROM placed
GROUP BY decile
