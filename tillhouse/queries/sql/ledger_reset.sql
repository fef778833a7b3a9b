SELECT * FROM processed_orders
WHERE fact_type <> 'restaurant_metrics' OR order_id NOT IN (SELECT order_id FROM order_envelopes)
