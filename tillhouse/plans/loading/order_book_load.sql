SELECT order_id, total_amount,
       (SELECT count(*) FROM order_items own WHERE own.order_id = o.order_id) AS n_lines,
       (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM order_items own WHERE own.order_id = o.order_id) AS units,
       (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM return_items own WHERE own.order_id = o.order_id)
           AS returned_units,
       (SELECT coalesce(sum(amount), 0) FROM payment_transactions own
        WHERE own.order_id = o.order_id AND own.status = 'captured') AS captured_amount
FROM shop_orders o
