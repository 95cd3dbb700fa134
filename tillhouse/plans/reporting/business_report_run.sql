WITH counts(report, n_rows) AS (
    SELECT 'category_specs', count(*) FROM ({{category_specs}})
    UNION ALL SELECT 'last_viewed', count(*) FROM ({{last_viewed}})
    UNION ALL SELECT 'low_stock', count(*) FROM ({{low_stock}})
    UNION ALL SELECT 'specs_matching_any', count(*) FROM ({{specs_matching_any}})
    UNION ALL SELECT 'product_views', count(*) FROM ({{product_views}})
    UNION ALL SELECT 'search_terms_by_daypart', count(*) FROM ({{search_terms_by_daypart}})
    UNION ALL SELECT 'cart_summary', count(*) FROM ({{cart_summary}})
    UNION ALL SELECT 'order_history', count(*) FROM ({{order_history}})
    UNION ALL SELECT 'returned_items', count(*) FROM ({{returned_items}})
    UNION ALL SELECT 'avg_days_between_orders', count(*) FROM ({{avg_days_between_orders}})
    UNION ALL SELECT 'cart_abandonment', count(*) FROM ({{cart_abandonment}})
    UNION ALL SELECT 'bought_together', count(*) FROM ({{bought_together}})
    UNION ALL SELECT 'customer_recency', count(*) FROM ({{customer_recency}})
)
SELECT report, DATE '2025-09-30' AS report_date, n_rows FROM counts
