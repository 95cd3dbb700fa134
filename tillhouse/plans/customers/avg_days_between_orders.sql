WITH gaps AS (
    SELECT user_id, CAST(timezone('UTC', order_date) AS DATE) AS day,
           day - lag(day) OVER (PARTITION BY user_id ORDER BY order_date) AS gap
    FROM shop_orders
)
SELECT user_id,
       CAST(CAST((20000 * sum(gap) + count(gap)) // (2 * nullif(count(gap), 0)) AS BIGINT) * 0.0001 AS DECIMAL(14, 4))
           AS avg_days_between_order
FROM gaps
GROUP BY user_id
