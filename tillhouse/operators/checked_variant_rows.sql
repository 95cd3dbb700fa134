-- Incoming variant rows, typed, with the reason for refusing them.
WITH typed AS (
    SELECT row_id, sent_at, body, body ->> 'sku' AS sku,
           CASE WHEN regexp_full_match(body ->> 'product_id', '[+-]?[0-9]+')
                THEN TRY_CAST(body ->> 'product_id' AS BIGINT) END AS product_id,
           TRY_CAST(body ->> 'price' AS DECIMAL(10, 2)) AS price,
           CASE WHEN NOT list_contains(json_keys(body), 'currency') THEN 'USD' ELSE body ->> 'currency' END AS currency,
           CASE WHEN NOT list_contains(json_keys(body), 'status') THEN 'active' ELSE body ->> 'status' END AS status
    FROM ({{distinct_incoming_rows}})
    WHERE target_table = 'product_variants'
)
SELECT * EXCLUDE (body),
       CASE WHEN body IS NULL THEN 'bad_json'
            WHEN sku IS NULL OR sku = '' OR length(sku) > 64 THEN 'bad_sku'
            WHEN product_id IS NULL THEN 'bad_product_id'
            WHEN price IS NULL OR price < 0 THEN 'bad_price'
            WHEN length(currency) > 3 THEN 'bad_currency'
            WHEN status NOT IN ('active', 'discontinued') THEN 'bad_status' END AS error
FROM typed
