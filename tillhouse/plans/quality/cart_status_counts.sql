SELECT status, count(*) AS n_carts FROM carts GROUP BY ALL
