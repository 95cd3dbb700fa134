-- The newest document of each sku.
SELECT * FROM ({{parsed_specs}})
WHERE sku <> ''
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY updated_at DESC NULLS LAST, doc_id DESC) = 1
