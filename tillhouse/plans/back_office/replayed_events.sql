-- The dated events of known sessions, numbered in `step`, up to and with the first checkout.
WITH numbered AS (
    SELECT e.* EXCLUDE (user_id), s.user_id, s.expires_at,
           row_number() OVER (PARTITION BY session_id ORDER BY e.created_at, event_id) AS step
    FROM ({{distinct_events}}) e JOIN shop_sessions s USING (session_id)
    WHERE e.created_at IS NOT NULL
)
SELECT *, min(created_at) FILTER (event_type = 'checkout') OVER visit AS checkout_ts
FROM numbered
WINDOW visit AS (PARTITION BY session_id)
QUALIFY step <= coalesce(min(step) FILTER (event_type = 'checkout') OVER visit, step)
