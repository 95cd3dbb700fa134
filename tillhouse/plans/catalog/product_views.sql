SELECT product_id, name, brand, count(*) AS n_views, count(DISTINCT user_id) AS n_user
FROM ({{distinct_events}}) JOIN product_variants USING (sku) JOIN products USING (product_id)
WHERE event_type = 'view'
GROUP BY ALL
