SELECT
    restaurant_id, day, unprocessed_orders, total_orders, total_revenue, avg_order_value,
    cash_payments, card_payments, reward_points, peak_hour, peak_hour_orders
FROM {{restaurant_days}}
JOIN (
    SELECT restaurant_id, day, count(*) AS unprocessed_orders
    FROM {{sales}}
    WHERE order_id NOT IN (SELECT order_id FROM processed_orders WHERE fact_type = 'restaurant_metrics')
    GROUP BY ALL
) USING (restaurant_id, day)
