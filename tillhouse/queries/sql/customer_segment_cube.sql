SELECT
    restaurant_id, customer_segment, age_group,
    count(*) AS customers,
    sum(lifetime_order_count)::BIGINT AS orders,
    sum(lifetime_order_value)::DOUBLE AS lifetime_value
FROM {{customer_profiles}}
GROUP BY CUBE (restaurant_id, customer_segment, age_group)
HAVING count(*) > 0
