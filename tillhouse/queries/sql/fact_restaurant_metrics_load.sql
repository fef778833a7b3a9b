SELECT
    restaurant_id, day, total_orders, total_revenue, avg_order_value,
    before_peak_orders, peak_orders, after_peak_orders, delivery_orders, pickup_orders,
    cash_payments, card_payments, reward_points, orders_with_promotion, total_discount_amount,
    peak_hour, peak_hour_orders, daily_reviews_count, daily_avg_rating, cumulative_avg_rating
FROM {{restaurant_days}}
