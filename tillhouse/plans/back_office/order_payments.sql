SELECT order_id, meta ->> 'payment_type' AS payment_type, meta ->> 'payment_status' AS status, total_amount AS amount,
       meta ->> 'provider_ref' AS provider_ref, order_date AS created_at
FROM ({{priced_checkouts}})
