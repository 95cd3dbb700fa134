WITH steps AS (
    SELECT product_id,
           lead(product_id) OVER (PARTITION BY session_id ORDER BY e.created_at, event_id) AS next_product_id
    FROM ({{distinct_events}}) e JOIN product_variants USING (sku)
    WHERE event_type = 'view' AND session_id IS NOT NULL AND e.created_at IS NOT NULL
), moves AS (SELECT *, count(*) AS n_moves FROM steps WHERE product_id <> next_product_id GROUP BY ALL)
SELECT product_id,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY n_moves DESC, next_product_id) AS INTEGER) AS position,
       next_product_id, n_moves, n_moves / sum(n_moves) OVER (PARTITION BY product_id) AS share
FROM moves
QUALIFY position <= 3
