SELECT
    order_id, s.restaurant_id, s.customer_id, s.creation_date,
    strftime(day, '%Y%m')::INTEGER AS year_month,
    total::DOUBLE AS total,
    r.name AS restaurant_name,
    c.full_name AS customer_name,
    a.city_town_name,
    p.name AS promotion_name,
    (SELECT count(*) FROM order_payments m WHERE m.order_id = s.order_id) AS payments,
    (
        SELECT coalesce(sum(amount), 0)::DOUBLE FROM order_payments m
        WHERE m.order_id = s.order_id AND m.status = 1
    ) AS paid_amount
FROM {{sales}} s
LEFT JOIN restaurants r ON r.restaurant_id = s.restaurant_id
LEFT JOIN restaurant_customers c ON c.customer_id = s.customer_id
LEFT JOIN customer_addresses a ON a.address_id = s.address_id
LEFT JOIN promotions p ON p.promotion_id = nullif(s.promotion_id, 0)
