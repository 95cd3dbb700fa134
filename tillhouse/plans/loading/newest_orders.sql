-- Every order as its newest export has it, or as it was booked if there is none.
FROM (FROM order_exports UNION ALL BY NAME FROM main.shop_orders)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC NULLS LAST, export_id DESC NULLS LAST) = 1
