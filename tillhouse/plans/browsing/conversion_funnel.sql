WITH journeys AS (
    SELECT session_id,
           string_agg(CASE event_type WHEN 'view' THEN 'v' WHEN 'cart_add' THEN 'a' WHEN 'checkout' THEN 'c' END, ''
                      ORDER BY created_at, event_id) AS steps
    FROM event_log WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT CAST(timezone('UTC', created_at) AS DATE) AS session_date, device_type, count(*) AS n_sessions,
       count(*) FILTER (steps LIKE '%v%') AS n_viewed, count(*) FILTER (steps LIKE '%v%a%') AS n_added,
       count(*) FILTER (steps LIKE '%v%a%c%') AS n_checked_out, n_checked_out / n_sessions AS conversion_rate
FROM shop_sessions ANTI JOIN carts USING (session_id) LEFT JOIN journeys USING (session_id)
WHERE created_at IS NOT NULL
GROUP BY 1, 2
