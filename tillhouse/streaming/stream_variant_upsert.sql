WITH changes AS ({{last_variant_changes}})
SELECT sku, product_id, price, currency, status, row_id AS last_row_id FROM changes
UNION ALL
SELECT sku, product_id, price, currency, status, NULL FROM product_variants ANTI JOIN changes USING (sku)
