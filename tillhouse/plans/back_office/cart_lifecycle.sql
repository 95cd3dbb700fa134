WITH begun AS (
    SELECT session_id AS cart_id, user_id, checkout_ts, expires_at, min(created_at) AS created_at
    FROM ({{replayed_events}})
    WHERE event_type = 'cart_add' AND sku IS NOT NULL
    GROUP BY ALL
), ended AS (
    SELECT *,
           CASE WHEN cart_id IN (SELECT cart_id FROM ({{allocate_stock}}) WHERE accepted) THEN 'converted'
                WHEN checkout_ts IS NOT NULL OR cart_id IN (SELECT cart_id FROM ({{cart_contents}})) THEN 'abandoned'
                ELSE 'active' END AS status
    FROM begun
)
SELECT cart_id, user_id, status, created_at,
       CASE WHEN status = 'active' THEN created_at ELSE coalesce(checkout_ts, expires_at) END AS updated_at
FROM ended
