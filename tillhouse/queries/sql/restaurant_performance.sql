SELECT
    restaurant_id,
    name,
    count(order_id) AS orders,
    coalesce(sum(total), 0)::DOUBLE AS revenue,
    count(DISTINCT day) AS active_days,
    coalesce(orders / nullif(active_days, 0), 0) AS avg_daily_orders,
    coalesce(sum(total)::DOUBLE / count(total), 0) AS avg_order_value,
    coalesce(max(in_hour), 0) AS peak_hour_capacity,
    avg(review_rating) AS avg_rating,
    rank() OVER (ORDER BY coalesce(sum(total), 0) DESC) AS revenue_rank
FROM restaurants
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY restaurant_id, day, hour(creation_date)) AS in_hour
    FROM {{sales}}
) USING (restaurant_id)
GROUP BY restaurant_id, name
