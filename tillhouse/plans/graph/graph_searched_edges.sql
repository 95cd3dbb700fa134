SELECT event_id, user_id, coalesce(meta ->> 'query', meta ->> 'term', meta ->> 'q') AS term,
       strftime(timezone('UTC', created_at), '%Y-%m-%dT%H:%M:%S') AS ts, session_id, device_id
FROM ({{distinct_events}}) SEMI JOIN shop_users USING (user_id)
WHERE event_type = 'search' AND term IS NOT NULL
