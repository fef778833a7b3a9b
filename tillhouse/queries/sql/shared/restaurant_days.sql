-- The metrics of each restaurant and day with sales.
WITH sales AS {{sales}},
days AS (
    SELECT
        restaurant_id,
        day,
        count(*) AS total_orders,
        sum(total)::DOUBLE AS total_revenue,
        sum(total)::DOUBLE / count(total) AS avg_order_value,
        count(*) FILTER (hour(creation_date) BETWEEN 6 AND 17) AS before_peak_orders,
        count(*) FILTER (hour(creation_date) BETWEEN 18 AND 20) AS peak_orders,
        count(*) FILTER (hour(creation_date) >= 21) AS after_peak_orders,
        count(*) FILTER (delivery_type = 1) AS delivery_orders,
        count(*) FILTER (delivery_type = 2) AS pickup_orders,
        count(promotion_id) AS orders_with_promotion,
        coalesce(sum(discount), 0)::DOUBLE AS total_discount_amount,
        count(review_rating) AS daily_reviews_count,
        coalesce(avg(review_rating), 0) AS daily_avg_rating
    FROM sales
    GROUP BY ALL
),
mix AS (
    SELECT
        s.restaurant_id,
        day,
        count(*) FILTER (payment_method_type = 2) AS cash_payments,
        count(*) FILTER (payment_method_type = 4) AS card_payments,
        count(*) FILTER (payment_method_type = 1) AS reward_points
    FROM sales s LEFT JOIN order_payments USING (order_id)
    GROUP BY ALL
),
peaks AS (
    SELECT restaurant_id, day, hour(creation_date)::INTEGER AS peak_hour, count(*) AS peak_hour_orders
    FROM sales
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY restaurant_id, day ORDER BY count(*) DESC, peak_hour) = 1
)
SELECT
    *,
    (
        SELECT coalesce(avg(review_rating), 0) FROM sales s
        WHERE s.restaurant_id = days.restaurant_id AND s.creation_date <= days.day::TIMESTAMP
    ) AS cumulative_avg_rating
FROM days JOIN mix USING (restaurant_id, day) JOIN peaks USING (restaurant_id, day)
