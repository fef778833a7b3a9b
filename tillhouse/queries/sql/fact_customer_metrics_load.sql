SELECT * FROM {{customer_order_metrics}}
