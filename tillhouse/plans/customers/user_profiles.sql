SELECT user_id, address.street AS street, address.city AS city, address.state AS state, address.country AS country,
       address.zip AS zip,
       (SELECT coalesce(list(DISTINCT device_id ORDER BY device_id), []) FROM shop_sessions s
        WHERE s.user_id = u.user_id AND device_id IS NOT NULL) AS device_ids,
       (SELECT first(device_id ORDER BY e.created_at DESC, event_id DESC) FROM event_log e
        WHERE e.user_id = u.user_id AND device_id IS NOT NULL AND e.created_at IS NOT NULL) AS last_device_id,
       (SELECT max(e.created_at) FROM event_log e WHERE e.user_id = u.user_id) AS last_active_at
FROM shop_users u
