SELECT user_id, max(created_at) AS last_active_at, last(event_type ORDER BY created_at, event_id) AS last_event_type,
       last(session_id ORDER BY created_at, event_id) FILTER (session_id IS NOT NULL) AS session_id,
       last(device_id ORDER BY created_at, event_id) FILTER (device_id IS NOT NULL) AS device_id
FROM event_log
WHERE user_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY user_id
