SELECT order_id, CAST(timezone('UTC', order_date) AS DATE) AS stored_day, export_id AS last_export_id, user_id, cart_id,
       status, order_date, paid_at, shipping_option, subtotal_amount, tax_amount, shipping_fee, total_amount,
       ship_street, ship_city, ship_state, ship_country, ship_zip,
       CAST(coalesce(len(shipments), 0) AS INTEGER) AS n_shipments,
       list_max([parcel.delivered_at FOR parcel IN shipments]) AS last_delivered_at
FROM ({{newest_orders}})
