-- Each stored order with the reason, if any, that keeps it out of the order fact.
SELECT
    *,
    CASE
        WHEN creation_date IS NULL THEN 'no_date'
        WHEN restaurant_id NOT IN (SELECT restaurant_id FROM restaurants) THEN 'unknown_restaurant'
        WHEN customer_id NOT IN (SELECT customer_id FROM restaurant_customers)
            THEN 'unknown_customer'
        WHEN status IS NULL OR delivery_type IS NULL OR order_method IS NULL
            OR sub_total IS NULL OR total IS NULL THEN 'missing_value'
        WHEN length(review_message) > 1000 THEN 'review_too_long'
    END AS reason
FROM restaurant_orders
