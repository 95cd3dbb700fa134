-- The first checkout of every session with an accepted line, with its amounts.
WITH subtotals AS (
    SELECT cart_id AS session_id, CAST(sum(price * quantity) AS DECIMAL(20, 2)) AS subtotal_amount
    FROM ({{allocate_stock}}) JOIN product_variants USING (sku)
    WHERE accepted
    GROUP BY ALL
)
SELECT session_id AS order_id, user_id, created_at AS order_date, meta, subtotal_amount,
       CAST(round(subtotal_amount * coalesce(TRY_CAST(meta ->> 'tax_rate' AS DECIMAL(17, 12)), 0), 2) AS DECIMAL(20, 2))
           AS tax_amount,
       CAST(CASE meta ->> 'shipping_option' WHEN 'standard' THEN 5.99 WHEN 'expedited' THEN 12.99
                                            WHEN 'overnight' THEN 24.99 ELSE 0 END AS DECIMAL(10, 2)) AS shipping_fee,
       CAST(subtotal_amount + tax_amount + shipping_fee AS DECIMAL(20, 2)) AS total_amount
FROM subtotals JOIN ({{replayed_events}}) USING (session_id)
WHERE event_type = 'checkout'
