WITH begun AS (
    SELECT DISTINCT session_id AS cart_id, user_id, checkout_ts, expires_at
    FROM ({{replayed_events}}) WHERE event_type = 'cart_add' AND sku IS NOT NULL
), filled AS (
    SELECT cart_id, list(sku ORDER BY sku) AS kept, list(quantity ORDER BY sku) AS amounts
    FROM ({{cart_contents}}) GROUP BY ALL
)
SELECT cart_id, user_id,
       CASE WHEN kept IS NOT NULL AND checkout_ts IS NOT NULL THEN 'converted'
            WHEN kept IS NULL AND checkout_ts IS NULL THEN 'active' ELSE 'abandoned' END AS status,
       coalesce(kept, []) AS skus, coalesce(amounts, []) AS quantities, coalesce(checkout_ts, expires_at) AS closed_at
FROM begun LEFT JOIN filled USING (cart_id)
