SELECT user_id, meta ->> 'term' AS search_term,
       CASE hour(timezone('UTC', created_at)) // 6 WHEN 1 THEN 'Morning' WHEN 2 THEN 'Evening' ELSE 'Night' END
           AS time_of_day,
       count(*) AS search_count
FROM ({{distinct_events}})
WHERE event_type = 'search' AND user_id IS NOT NULL
GROUP BY ALL
