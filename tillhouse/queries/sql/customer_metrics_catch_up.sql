SELECT
    order_id, customer_id, running_order_count, running_total_spend, days_since_last_order,
    daily_orders
FROM {{customer_order_metrics}}
WHERE order_id NOT IN (SELECT order_id FROM processed_orders WHERE fact_type = 'customer_metrics')
