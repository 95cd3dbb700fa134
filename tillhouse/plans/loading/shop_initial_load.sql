WITH counts(table_name, n_read, n_distinct, n_refused) AS (
    SELECT 'shop_users', count(*), count(DISTINCT user_id), 0 FROM shop_users
    UNION ALL SELECT 'shop_sessions', count(*), count(DISTINCT session_id), 0 FROM shop_sessions
    UNION ALL SELECT 'products', count(*), count(DISTINCT product_id),
        count(*) FILTER (status NOT IN ('active', 'discontinued', 'draft') OR length(name) > 255) FROM products
    UNION ALL SELECT 'product_variants', count(*), count(DISTINCT sku),
        count(*) FILTER (status NOT IN ('active', 'discontinued') OR qty_available < 0 OR qty_reserved < 0)
        FROM product_variants
    UNION ALL SELECT 'carts', count(*), count(DISTINCT cart_id),
        count(*) FILTER (status NOT IN ('active', 'abandoned', 'converted')) FROM carts
    UNION ALL SELECT 'shop_orders', count(*), count(DISTINCT order_id),
        count(*) FILTER (status NOT IN ('placed', 'paid', 'shipped', 'delivered', 'cancelled', 'refunded',
                                        'partially_refunded'))
        FROM shop_orders
    UNION ALL SELECT 'order_items', count(*), count(DISTINCT order_item_id),
        count(*) FILTER (quantity <= 0) FROM order_items
    UNION ALL SELECT 'payment_transactions', count(*), count(DISTINCT payment_txn_id),
        count(*) FILTER (payment_type NOT IN ('credit_card', 'bank_account')
                         OR status NOT IN ('authorized', 'captured', 'declined', 'refunded', 'partially_refunded'))
        FROM payment_transactions
    UNION ALL SELECT 'return_items', count(*), count(DISTINCT return_item_id),
        count(*) FILTER (quantity <= 0 OR status NOT IN ('initiated', 'received', 'refunded', 'exchanged', 'rejected'))
        FROM return_items
    UNION ALL SELECT 'event_log', count(*), count(DISTINCT event_id),
        count(DISTINCT event_id) FILTER (event_type NOT IN ('view', 'search', 'cart_add', 'cart_remove', 'checkout'))
        FROM event_log
)
SELECT table_name, n_read, n_read - n_distinct AS n_repeated, n_refused, n_distinct - n_refused AS n_loaded FROM counts
