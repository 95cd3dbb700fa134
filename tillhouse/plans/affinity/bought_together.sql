WITH lines AS (
    SELECT order_id, name, regexp_matches(lower(name), 'headphones|earbuds') AS is_keyword
    FROM ({{graph_purchased_edges}}) JOIN ({{graph_of_product_edges}}) USING (sku) JOIN products USING (product_id)
)
SELECT name, count(DISTINCT order_id) AS cnt, CAST(row_number() OVER (ORDER BY cnt DESC, name) AS INTEGER) AS position
FROM lines
WHERE NOT is_keyword AND order_id IN (SELECT order_id FROM lines WHERE is_keyword)
GROUP BY name
QUALIFY position <= 3
