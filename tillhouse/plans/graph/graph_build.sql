WITH cart_edges AS ({{graph_cart_edges}}), searched AS ({{graph_searched_edges}})
SELECT 'Customer' AS name, 'vertex' AS kind, count(*) AS n_rows FROM shop_users
UNION ALL SELECT 'Product', 'vertex', count(*) FROM products WHERE status = 'active'
UNION ALL SELECT 'Variant', 'vertex', count(*) FROM product_variants WHERE status = 'active'
UNION ALL SELECT 'SearchTerm', 'vertex', count(DISTINCT term) FROM searched
UNION ALL SELECT 'OF_PRODUCT', 'edge', count(*) FROM ({{graph_of_product_edges}})
UNION ALL SELECT 'VIEWED', 'edge', count(*) FROM ({{graph_viewed_edges}})
UNION ALL SELECT 'ADDED_TO_CART', 'edge', count(*) FROM cart_edges WHERE edge_type = 'ADDED_TO_CART'
UNION ALL SELECT 'REMOVED_FROM_CART', 'edge', count(*) FROM cart_edges WHERE edge_type = 'REMOVED_FROM_CART'
UNION ALL SELECT 'SEARCHED', 'edge', count(*) FROM searched
UNION ALL SELECT 'PURCHASED', 'edge', count(*) FROM ({{graph_purchased_edges}})
UNION ALL SELECT 'RETURNED', 'edge', count(*) FROM ({{graph_returned_edges}})
