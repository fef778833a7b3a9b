SELECT
    restaurant_id,
    isodow(slot_start)::INTEGER AS day_of_week,
    strftime(slot_start, '%H:%M') AS slot,
    sum(n)::BIGINT AS orders,
    sum(spend)::DOUBLE AS revenue,
    count(*) AS active_dates,
    max(n) AS max_orders
FROM (
    SELECT
        restaurant_id,
        time_bucket(INTERVAL 15 MINUTES, creation_date) AS slot_start,
        count(*) AS n,
        sum(total) AS spend
    FROM {{sales}}
    GROUP BY ALL
)
GROUP BY ALL
