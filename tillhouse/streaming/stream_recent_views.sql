SELECT user_id, list(sku ORDER BY created_at DESC NULLS LAST, event_id DESC)[:5] AS skus,
       max(created_at) AS last_viewed_at
FROM ({{distinct_events}})
WHERE event_type = 'view' AND user_id IS NOT NULL AND sku IS NOT NULL
GROUP BY user_id
