WITH days AS {{restaurant_days}}
SELECT
    restaurant_id,
    day,
    coalesce(total_orders, 0) AS total_orders,
    coalesce(total_revenue, 0) AS total_revenue,
    coalesce(avg_order_value, 0) AS avg_order_value,
    peak_hour,
    coalesce(peak_hour_orders, 0) AS peak_hour_orders
FROM (
    SELECT restaurant_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM days
    GROUP BY restaurant_id
) LEFT JOIN days USING (restaurant_id, day)
