WITH counted AS (
    SELECT CAST(timezone('UTC', e.created_at) AS DATE) AS view_date, product_id, count(DISTINCT event_id) AS n_views
    FROM event_log e JOIN product_variants USING (sku)
    WHERE event_type = 'view' AND e.created_at IS NOT NULL
    GROUP BY ALL
)
SELECT view_date,
       CAST(row_number() OVER (PARTITION BY view_date ORDER BY n_views DESC, product_id) AS INTEGER) AS position,
       product_id, n_views
FROM counted
QUALIFY position <= 10
