SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY e.created_at DESC NULLS LAST, event_id DESC) AS INTEGER)
           AS position,
       first_name, last_name, sku, name, brand, description
FROM ({{distinct_events}}) e
JOIN shop_users USING (user_id) JOIN product_variants USING (sku) JOIN products USING (product_id)
WHERE event_type = 'view'
QUALIFY position <= 5
