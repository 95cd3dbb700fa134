SELECT user_id, 'user:' || user_id || ':recent_views' AS cache_key,
       list(sku ORDER BY created_at DESC NULLS LAST, event_id DESC) AS skus
FROM ({{distinct_events}})
WHERE event_type = 'view' AND user_id IS NOT NULL AND sku IS NOT NULL
GROUP BY user_id
