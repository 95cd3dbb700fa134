SELECT order_id, user_id, 'paid' AS status, order_date,
       order_date + to_seconds(60 * coalesce(TRY_CAST(meta ->> 'pay_delay_minutes' AS DECIMAL(15, 6)), 0)) AS paid_at,
       meta ->> 'shipping_option' AS shipping_option, subtotal_amount, tax_amount, shipping_fee, total_amount,
       address.street AS ship_street, address.city AS ship_city, address.state AS ship_state,
       address.country AS ship_country, address.zip AS ship_zip
FROM ({{priced_checkouts}}) LEFT JOIN shop_users USING (user_id)
