WITH numbered AS (
    SELECT *,
           count(*) FILTER (event_type = 'search') OVER (PARTITION BY session_id ORDER BY created_at, event_id) AS nth
    FROM ({{distinct_events}}) WHERE session_id IS NOT NULL AND created_at IS NOT NULL
), searches AS (
    SELECT session_id, nth, bool_or(event_type = 'view') AS has_view, bool_or(event_type = 'cart_add') AS has_add,
           min(trim(lower(coalesce(meta ->> 'query', meta ->> 'term', meta ->> 'q')), ' '))
               FILTER (event_type = 'search') AS term
    FROM numbered GROUP BY ALL
)
SELECT term, count(*) AS n_searches, count(DISTINCT session_id) AS n_sessions,
       count(*) FILTER (has_view) AS n_with_view,
       count(*) FILTER (has_add) AS n_with_add, n_with_add / n_searches AS add_rate
FROM searches
WHERE term <> ''
GROUP BY term
