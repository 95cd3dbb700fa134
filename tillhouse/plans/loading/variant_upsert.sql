WITH changes AS ({{last_variant_changes}}), changed AS (
    SELECT sku, c.product_id, c.price, c.currency, c.status, v.qty_available,
           CASE WHEN v.sku IS NULL THEN TIMESTAMPTZ '2025-10-01 00:00:00+00' ELSE v.created_at END AS created_at,
           TIMESTAMPTZ '2025-10-01 00:00:00+00' AS updated_at,
           CASE WHEN v.sku IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM changes c LEFT JOIN product_variants v USING (sku)
    WHERE c.product_id IS DISTINCT FROM v.product_id OR c.price IS DISTINCT FROM v.price
       OR c.currency IS DISTINCT FROM v.currency OR c.status IS DISTINCT FROM v.status
)
SELECT * FROM changed
UNION ALL
SELECT sku, product_id, price, currency, status, qty_available, created_at, updated_at, 'unchanged'
FROM product_variants ANTI JOIN changed USING (sku)
