SELECT min(created_at) AS min_ts, max(created_at) AS max_ts FROM event_log
