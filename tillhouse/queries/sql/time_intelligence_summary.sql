SELECT
    restaurant_id, day_part, is_peak_hour, is_business_hour, is_weekend, is_holiday,
    count(*) AS orders,
    sum(total)::DOUBLE AS revenue,
    sum(total)::DOUBLE / count(total) AS avg_order_value,
    count(*) / sum(count(*)) OVER (PARTITION BY restaurant_id) AS order_share
FROM {{sales}} JOIN {{calendar_hours}} ON hour_start = date_trunc('hour', creation_date)
GROUP BY 1, 2, 3, 4, 5, 6
