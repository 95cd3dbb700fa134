FROM ({{order_status_sync}})
