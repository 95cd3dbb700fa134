FROM ({{customer_history_sync}})
