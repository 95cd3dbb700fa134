SELECT order_item_id, line.order_id, line.quantity AS qty_ordered, CAST(sum(back.quantity) AS BIGINT) AS qty_returned,
       count(*) FILTER (back.order_id <> line.order_id) AS n_misfiled
FROM order_items line JOIN return_items back USING (order_item_id)
WHERE status IS NULL OR status <> 'rejected'
GROUP BY 1, 2, 3
HAVING qty_returned > qty_ordered OR n_misfiled > 0
