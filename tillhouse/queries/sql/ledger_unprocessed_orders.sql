SELECT order_id, fact_type, restaurant_id, creation_date
FROM (
    SELECT *, unnest(['restaurant_metrics', 'customer_metrics', 'orders', 'payments']) AS fact_type
    FROM restaurant_orders
) ANTI JOIN processed_orders USING (order_id, fact_type)
