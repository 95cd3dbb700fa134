-- The accepted change of each sku that was sent last.
SELECT * FROM ({{checked_variant_rows}})
WHERE error IS NULL
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY sent_at DESC NULLS LAST, row_id DESC) = 1
