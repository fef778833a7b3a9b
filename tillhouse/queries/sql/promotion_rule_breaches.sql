WITH used AS (
    SELECT s.*, min_sub_total, only_first_order, once_per_customer
    FROM (
        SELECT
            *,
            row_number() OVER (
                PARTITION BY customer_id, restaurant_id ORDER BY creation_date, order_id
            ) AS nth_visit,
            row_number() OVER (
                PARTITION BY customer_id, promotion_id ORDER BY creation_date, order_id
            ) AS nth_use
        FROM {{sales}}
    ) s
    JOIN promotions USING (promotion_id)
    WHERE promotion_id <> 0
)
SELECT order_id, rule, restaurant_id, customer_id, promotion_id, discount::DOUBLE AS discount
FROM (
    SELECT *, 'below_minimum' AS rule FROM used WHERE sub_total < min_sub_total
    UNION ALL SELECT *, 'not_first_order' FROM used WHERE only_first_order AND nth_visit > 1
    UNION ALL SELECT *, 'repeated_use' FROM used WHERE once_per_customer AND nth_use > 1
)
