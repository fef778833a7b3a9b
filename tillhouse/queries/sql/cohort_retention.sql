WITH sales AS {{sales}},
cohorts AS (
    SELECT
        restaurant_id,
        customer_id,
        min(month_start) AS cohort_month,
        count(*) OVER (PARTITION BY restaurant_id, min(month_start)) AS cohort_size
    FROM sales
    GROUP BY restaurant_id, customer_id
)
SELECT
    restaurant_id,
    cohort_month,
    date_diff('month', cohort_month, month_start)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    sum(total)::DOUBLE AS revenue,
    active_customers / cohort_size AS retention
FROM sales JOIN cohorts USING (restaurant_id, customer_id)
GROUP BY 1, 2, 3, 4
