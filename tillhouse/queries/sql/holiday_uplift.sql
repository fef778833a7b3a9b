WITH sales AS {{sales}}
SELECT
    restaurant_id,
    holiday_date,
    count(*) FILTER (ahead = 0) AS orders,
    coalesce(sum(total) FILTER (ahead = 0), 0)::DOUBLE AS revenue,
    count(*) FILTER (ahead > 0) / 4 AS usual_orders,
    coalesce(sum(total) FILTER (ahead > 0), 0)::DOUBLE / 4 AS usual_revenue,
    orders / nullif(usual_orders, 0) AS order_ratio
FROM (SELECT *, unnest([0, 7, 14, 21, 28]) AS ahead FROM sales)
JOIN {{holidays}} ON holiday_date = day + ahead
WHERE by_rule AND holiday_date BETWEEN (SELECT min(day) FROM sales) AND (SELECT max(day) FROM sales)
GROUP BY restaurant_id, holiday_date
