WITH surviving AS (
    SELECT *, TRY_CAST(regexp_extract(meta ->> 'qty', '^[+-]?[0-9]+$') AS INTEGER) AS qty
    FROM ({{replayed_events}})
    WHERE sku IS NOT NULL
    QUALIFY event_type = 'cart_add'
        AND step > coalesce(max(step) FILTER (event_type = 'cart_remove') OVER (PARTITION BY session_id, sku), 0)
)
SELECT session_id AS cart_id, sku, min(event_id) AS cart_item_id, CAST(sum(qty) AS BIGINT) AS quantity,
       coalesce(checkout_ts, expires_at) AS added_at
FROM surviving
GROUP BY ALL
HAVING sum(qty) > 0
