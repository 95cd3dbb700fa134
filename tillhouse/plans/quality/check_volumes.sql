WITH counts(table_name, n_rows, minimum) AS (
    SELECT 'users', count(*), CAST(1000 AS BIGINT) FROM shop_users
    UNION ALL SELECT 'products', count(*), 5000 FROM products
    UNION ALL SELECT 'orders', count(*), 100000 FROM shop_orders
    UNION ALL SELECT 'events', count(DISTINCT event_id), 500000 FROM event_log
)
SELECT *, n_rows >= minimum AS ok FROM counts
