WITH methods AS (
    SELECT p.restaurant_id, payment_method_id, payment_method_type = 2 AS is_cash
    FROM order_payments p LEFT JOIN restaurant_orders USING (order_id)
    QUALIFY row_number() OVER (
        PARTITION BY p.restaurant_id, payment_method_id ORDER BY creation_date NULLS LAST, payment_id
    ) = 1
),
paid AS (
    SELECT order_id, count(*) AS n, sum(amount) AS paid, sum(amount) FILTER (is_cash) AS cash
    FROM order_payments JOIN methods USING (restaurant_id, payment_method_id)
    WHERE sub_total IS NOT NULL AND amount IS NOT NULL AND status IS NOT NULL
    GROUP BY order_id
)
SELECT
    o.restaurant_id,
    strftime(o.creation_date, '%Y%m')::INTEGER AS year_month,
    customer_segment,
    name AS restaurant_name,
    count(*) AS orders,
    count(DISTINCT customer_id) AS customers,
    sum(total)::DOUBLE AS revenue,
    count(*) FILTER (promotion_id IN (SELECT nullif(promotion_id, 0) FROM promotions))
        AS promotion_orders,
    coalesce(sum(n), 0)::BIGINT AS payments,
    coalesce(sum(paid.paid), 0)::DOUBLE AS payment_amount,
    coalesce(sum(cash), 0)::DOUBLE AS cash_amount
FROM {{screened_orders}} o
JOIN restaurants USING (restaurant_id)
JOIN (SELECT customer_id, customer_segment FROM {{customer_profiles}}) USING (customer_id)
LEFT JOIN paid USING (order_id)
WHERE reason IS NULL
GROUP BY ALL
