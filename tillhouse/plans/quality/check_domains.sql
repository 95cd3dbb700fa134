WITH counts(table_name, per_rule) AS (
    SELECT 'shop_users', [
        count(*) FILTER ((user_id || email || password_hash) IS NULL),
        0,
        0,
        0,
        count(*) FILTER (greatest(length(first_name), length(last_name)) > 100
                         OR greatest(length(email), length(password_hash)) > 255)
    ] FROM shop_users
    UNION ALL
    SELECT 'shop_sessions', [
        count(*) FILTER ((session_id || user_id) IS NULL),
        0,
        0,
        0,
        count(*) FILTER (length(device_type) > 50)
    ] FROM shop_sessions
    UNION ALL
    SELECT 'products', [
        count(*) FILTER ((product_id || category || name) IS NULL),
        count(*) FILTER (status NOT IN ('active', 'discontinued', 'draft')),
        0,
        0,
        count(*) FILTER (length(name) > 255 OR greatest(length(brand), length(manufacturer)) > 100)
    ] FROM products
    UNION ALL
    SELECT 'product_variants', [
        count(*) FILTER ((sku || product_id || price) IS NULL),
        count(*) FILTER (status NOT IN ('active', 'discontinued')),
        count(*) FILTER (least(qty_available, qty_reserved) < 0),
        count(*) FILTER (price < 0),
        count(*) FILTER (length(sku) > 64 OR length(currency) > 3)
    ] FROM product_variants
    UNION ALL
    SELECT 'carts', [
        count(*) FILTER ((cart_id || user_id) IS NULL),
        count(*) FILTER (status NOT IN ('active', 'abandoned', 'converted')),
        count(*) FILTER (list_min([item.quantity FOR item IN cart_items]) <= 0),
        0,
        0
    ] FROM carts
    UNION ALL
    SELECT 'shop_orders', [
        count(*) FILTER ((order_id || user_id || subtotal_amount || tax_amount || shipping_fee || total_amount
                          || ship_street || ship_city || ship_state || ship_country || ship_zip) IS NULL),
        count(*) FILTER (status NOT IN ('placed', 'paid', 'shipped', 'delivered', 'cancelled', 'refunded',
                                        'partially_refunded')),
        0,
        count(*) FILTER (least(subtotal_amount, tax_amount, shipping_fee, total_amount) < 0),
        count(*) FILTER (length(shipping_option) > 50 OR length(ship_street) > 255 OR length(ship_zip) > 20
                         OR greatest(length(ship_city), length(ship_state), length(ship_country)) > 100)
    ] FROM shop_orders
    UNION ALL
    SELECT 'order_items', [
        count(*) FILTER ((order_item_id || order_id || sku || quantity) IS NULL),
        0,
        count(*) FILTER (quantity <= 0),
        0,
        count(*) FILTER (length(sku) > 64)
    ] FROM order_items
    UNION ALL
    SELECT 'payment_transactions', [
        count(*) FILTER ((payment_txn_id || order_id || payment_type || status || amount) IS NULL),
        count(*) FILTER (payment_type NOT IN ('credit_card', 'bank_account')
                         OR status NOT IN ('authorized', 'captured', 'declined', 'refunded', 'partially_refunded')),
        0,
        count(*) FILTER (amount < 0),
        count(*) FILTER (length(provider_ref) > 128)
    ] FROM payment_transactions
    UNION ALL
    SELECT 'return_items', [
        count(*) FILTER ((return_item_id || return_id || order_id || order_item_id || quantity
                          || refund_amount || restocking_fee) IS NULL),
        count(*) FILTER (status NOT IN ('initiated', 'received', 'refunded', 'exchanged', 'rejected')),
        count(*) FILTER (quantity <= 0),
        count(*) FILTER (least(refund_amount, restocking_fee) < 0),
        count(*) FILTER (length(reason) > 100)
    ] FROM return_items
    UNION ALL
    SELECT 'event_log', [
        count(*) FILTER ((event_id || event_type) IS NULL),
        count(*) FILTER (event_type NOT IN ('view', 'search', 'cart_add', 'cart_remove', 'checkout')),
        0,
        0,
        count(*) FILTER (length(sku) > 64)
    ] FROM (SELECT DISTINCT * FROM event_log)
)
SELECT table_name, unnest(['required', 'allowed_values', 'quantity', 'money', 'length']) AS rule,
       unnest(per_rule) AS violations
FROM counts
