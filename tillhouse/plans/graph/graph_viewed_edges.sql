WITH views AS (
    SELECT *, strftime(timezone('UTC', created_at), '%Y-%m-%dT%H:%M:%S') AS ts
    FROM event_log SEMI JOIN shop_users USING (user_id) WHERE event_type = 'view'
)
SELECT user_id, product_id, first(ts ORDER BY event_id) AS first_ts, last(ts ORDER BY event_id) AS last_ts
FROM views JOIN ({{graph_of_product_edges}}) USING (sku)
GROUP BY ALL
