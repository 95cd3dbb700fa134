SELECT * EXCLUDE (meta) REPLACE (coalesce(metadata_json, '{}') AS metadata_json)
FROM ({{distinct_events}})
WHERE event_type IN ('view', 'search', 'cart_add', 'cart_remove', 'checkout')
  AND (metadata_json IS NULL OR meta IS NOT NULL)
