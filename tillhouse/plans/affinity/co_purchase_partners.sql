WITH members AS ({{baskets}}), supports AS (SELECT product_id AS id, count(*) AS n FROM members GROUP BY ALL)
SELECT product_id,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY n_orders DESC, partner_id) AS INTEGER) AS position,
       partner_id, n_orders, n_orders / own.n AS confidence,
       (n_orders / own.n) / (other.n / (SELECT count(DISTINCT order_id) FROM members)) AS lift
FROM ({{basket_pairs}}) JOIN supports own ON own.id = product_id JOIN supports other ON other.id = partner_id
QUALIFY position <= 3
