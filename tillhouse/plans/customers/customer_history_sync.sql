WITH shop_orders AS ({{newest_orders}})
FROM ({{customer_history_store}})
