WITH counted AS (
    SELECT user_id, total_amount, CAST(date_trunc('month', timezone('UTC', order_date)) AS DATE) AS order_month,
           min(order_month) OVER (PARTITION BY user_id) AS cohort_month
    FROM shop_orders
    WHERE order_date IS NOT NULL AND status IS DISTINCT FROM 'cancelled'
), sizes AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM counted GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_month) AS INTEGER) AS month_offset, cohort_size,
       count(DISTINCT user_id) AS n_buyers, CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue,
       n_buyers / cohort_size AS retention
FROM counted JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
