SELECT event_id, strftime(timezone('UTC', created_at), '%Y-%m-%dT%H:%M:%S') AS ts,
       CASE WHEN meta IS NULL AND metadata_json IS NOT NULL THEN 'raw' ELSE entry.key END AS member,
       CASE WHEN meta IS NULL THEN metadata_json ELSE entry.value ->> '$' END AS value
FROM ({{distinct_events}}) LEFT JOIN json_each(meta) entry ON true
