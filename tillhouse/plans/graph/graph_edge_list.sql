WITH edges(src, dst, edge_type) AS (
    SELECT 'Variant:' || sku, 'Product:' || product_id, 'OF_PRODUCT' FROM ({{graph_of_product_edges}})
    UNION ALL SELECT 'Customer:' || user_id, 'Product:' || product_id, 'VIEWED' FROM ({{graph_viewed_edges}})
    UNION ALL SELECT 'Customer:' || user_id, 'Variant:' || sku, edge_type FROM ({{graph_cart_edges}})
    UNION ALL SELECT 'Customer:' || user_id, 'SearchTerm:' || term, 'SEARCHED' FROM ({{graph_searched_edges}})
    UNION ALL SELECT 'Customer:' || user_id, 'Variant:' || sku, 'PURCHASED' FROM ({{graph_purchased_edges}})
    UNION ALL SELECT 'Customer:' || user_id, 'Variant:' || sku, 'RETURNED' FROM ({{graph_returned_edges}})
)
SELECT *, count(*) AS n_edges FROM edges GROUP BY ALL
