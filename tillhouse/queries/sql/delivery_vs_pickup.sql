SELECT
    restaurant_id,
    month_start,
    count(*) FILTER (delivery_type = 1) AS delivery_orders,
    count(*) FILTER (delivery_type = 2) AS pickup_orders,
    count(*) - delivery_orders - pickup_orders AS other_orders,
    coalesce(sum(total) FILTER (delivery_type = 1), 0)::DOUBLE AS delivery_revenue,
    coalesce(sum(total) FILTER (delivery_type = 2), 0)::DOUBLE AS pickup_revenue,
    coalesce(sum(delivery_fee) FILTER (delivery_type = 1), 0)::DOUBLE AS delivery_fees,
    (sum(total) FILTER (delivery_type = 1))::DOUBLE / delivery_orders AS delivery_avg_value,
    (sum(total) FILTER (delivery_type = 2))::DOUBLE / pickup_orders AS pickup_avg_value,
    delivery_orders / count(*) AS delivery_share
FROM {{sales}}
GROUP BY restaurant_id, month_start
