WITH sales AS (
    SELECT *, order_id NOT IN (SELECT order_id FROM restaurant_orders) AS is_new
    FROM {{merged_orders}}
    WHERE creation_date IS NOT NULL AND total IS NOT NULL
),
days AS (
    SELECT
        restaurant_id,
        creation_date::DATE AS day,
        count(*) FILTER (is_new) AS new_orders,
        count(*) AS total_orders,
        sum(total)::DOUBLE AS total_revenue,
        count(review_rating) AS daily_reviews_count
    FROM sales
    GROUP BY ALL
)
SELECT
    *,
    (
        SELECT coalesce(avg(review_rating), 0) FROM sales s
        WHERE s.restaurant_id = days.restaurant_id AND s.creation_date <= days.day::TIMESTAMP
    ) AS cumulative_avg_rating
FROM days
WHERE new_orders > 0
