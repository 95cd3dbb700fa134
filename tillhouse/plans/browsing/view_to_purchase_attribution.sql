WITH views AS (
    SELECT user_id, product_id, event_id, e.created_at AS viewed_at, meta ->> 'surface' AS surface
    FROM ({{distinct_events}}) e JOIN product_variants USING (sku) WHERE event_type = 'view'
)
SELECT order_item_id, o.user_id, v.product_id, event_id AS view_event_id, viewed_at, surface
FROM order_items JOIN shop_orders o USING (order_id) JOIN product_variants v USING (sku)
LEFT JOIN views ON views.user_id = o.user_id AND views.product_id = v.product_id
               AND viewed_at >= order_date - INTERVAL 168 HOURS AND viewed_at <= order_date
WHERE order_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY viewed_at DESC, event_id DESC) = 1
