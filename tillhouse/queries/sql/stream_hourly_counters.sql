SELECT
    restaurant_id,
    date_trunc('hour', creation_date) AS hour_start,
    count(DISTINCT order_id) AS orders,
    max(creation_date) AS last_order_date
FROM {{usable_fetches}}
WHERE fetched_at BETWEEN creation_date AND creation_date + INTERVAL 2 HOURS
GROUP BY ALL
