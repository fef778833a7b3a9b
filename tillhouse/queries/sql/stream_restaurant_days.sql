SELECT
    restaurant_id,
    creation_date::DATE AS day,
    count(*) AS total_orders,
    sum(total)::DOUBLE AS total_revenue,
    count(*) FILTER (delivery_type = 1) AS delivery_orders,
    count(*) FILTER (delivery_type = 2) AS pickup_orders,
    coalesce(avg(review_rating), 0) AS daily_avg_rating,
    first(hour(creation_date) ORDER BY in_hour DESC, creation_date)::INTEGER AS peak_hour
FROM (
    SELECT *, count(*) OVER (PARTITION BY restaurant_id, date_trunc('hour', creation_date)) AS in_hour
    FROM {{latest_orders}}
    WHERE total IS NOT NULL
)
GROUP BY ALL
