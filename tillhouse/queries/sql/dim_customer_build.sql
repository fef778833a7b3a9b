SELECT
    customer_id,
    row_number() OVER (ORDER BY customer_id) AS customer_key,
    restaurant_id, full_name, age_group, lifetime_order_count,
    lifetime_order_value::DOUBLE AS lifetime_order_value,
    average_order_value, first_order_date, last_order_date, customer_tenure_days, customer_segment
FROM {{customer_profiles}}
