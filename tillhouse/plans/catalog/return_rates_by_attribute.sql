WITH named AS (SELECT *, unnest(['size', 'color', 'material']) AS attribute FROM ({{current_specs}}))
SELECT category, attribute, attributes ->> attribute AS value, count(*) AS n_lines,
       count(returned.order_item_id) AS n_returned, n_returned / n_lines AS return_rate
FROM named JOIN order_items USING (sku)
LEFT JOIN (SELECT DISTINCT order_item_id FROM return_items) returned USING (order_item_id)
WHERE value IS NOT NULL
GROUP BY 1, 2, 3
