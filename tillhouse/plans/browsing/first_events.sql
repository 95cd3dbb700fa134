SELECT event_id, row_number() OVER (ORDER BY event_id) AS position, * EXCLUDE (event_id, meta)
FROM ({{distinct_events}})
QUALIFY position <= 5000
