SELECT count(*) AS n_carts, count(*) FILTER (status <> 'converted') AS n_not_converted,
       CAST((20000 * n_not_converted + n_carts) // (2 * nullif(n_carts, 0)) * 0.01 AS DECIMAL(5, 2)) AS pct_abandoned
FROM carts
WHERE created_at BETWEEN TIMESTAMPTZ '2025-08-31 00:00:00+00' AND TIMESTAMPTZ '2025-09-30 00:00:00+00'
