SELECT order_id, restaurant_id, creation_date
FROM restaurant_orders
WHERE order_id IN (SELECT order_id FROM processed_orders WHERE fact_type = 'customer_metrics')
