WITH sales AS {{sales}},
firsts AS (
    SELECT * FROM sales
    QUALIFY row_number() OVER (
        PARTITION BY restaurant_id, customer_id ORDER BY creation_date, order_id
    ) = 1
)
SELECT
    f.restaurant_id,
    coalesce(f.promotion_id, 0) <> 0 AS with_promotion,
    count(DISTINCT f.customer_id) AS new_customers,
    count(DISTINCT s.customer_id) AS returned_customers,
    returned_customers / new_customers AS repeat_rate,
    coalesce(sum(s.total), 0)::DOUBLE AS follow_up_revenue
FROM firsts f
LEFT JOIN sales s
    ON s.restaurant_id = f.restaurant_id
    AND s.customer_id = f.customer_id
    AND s.creation_date > f.creation_date
    AND s.creation_date <= f.creation_date + INTERVAL 60 DAYS
WHERE f.creation_date + INTERVAL 60 DAYS <= (SELECT max(creation_date) FROM sales)
GROUP BY 1, 2
